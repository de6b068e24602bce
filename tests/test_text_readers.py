"""Delimited text files read into typed tables, line numbers kept per file."""

from __future__ import annotations

import os
import uuid

import pytest
from ratingfx.runtime import checkpoint_root
from ratingfx.sources.delimited import read_catalogue_text, read_lines, read_rating_text


def _local_folder(spark) -> str:
    root = checkpoint_root(spark)
    folder = (root[len("file:"):] if root.startswith("file:") else root) + f"/ratingfx-tests/{uuid.uuid4().hex}"
    os.makedirs(folder)
    return folder


def test_rating_text_files(spark):
    folder = _local_folder(spark)
    # Made-up delivery files: a header, a blank line, a tab-separated line and a bad rating.
    with open(f"{folder}/r1.dat", "w", encoding="utf-8") as fh:
        fh.write("userId::movieId::rating::timestamp\n7::42::3.5::1596326400\n\n8\t43\t4\t1596326401\n")
    with open(f"{folder}/r2.dat", "w", encoding="utf-8") as fh:
        fh.write("9::44::5,0::1596326402\r\n10::45::0.5::1596326403\r\n")
    lines = {(r["file_name"], r["line_no"]): r["line"] for r in read_lines(spark, folder).collect()}
    assert lines[("r1.dat", 1)] == "userId::movieId::rating::timestamp"
    assert lines[("r1.dat", 3)] == "" and len([k for k in lines if k[0] == "r1.dat"]) == 4
    assert lines[("r2.dat", 2)] == "10::45::0.5::1596326403\r"
    valid, bad = read_rating_text(spark, folder)
    assert sorted((r["file_name"], r["line_no"], r["user_id"], r["rating"]) for r in valid.collect()) == [
        ("r1.dat", 2, 7, 3.5), ("r1.dat", 4, 8, 4.0), ("r2.dat", 2, 10, 0.5)]
    assert sorted((r["file_name"], r["line_no"]) for r in bad.collect()) == [
        ("r1.dat", 1), ("r1.dat", 3), ("r2.dat", 1)]


def test_catalogue_text_file(spark):
    folder = _local_folder(spark)
    with open(f"{folder}/films.dat", "w", encoding="utf-8") as fh:
        fh.write("\ufeff1::Harbour (1999)::Comedy|Drama\n2::Station::(2011)::Drama\n3::No genres\n")
    got = sorted((r["line_no"], r["item_id"], r["title"], r["genres"]) for r in read_catalogue_text(spark, folder).collect())
    assert got == [(1, 1, "Harbour (1999)", "Comedy|Drama"), (2, 2, "Station", "(2011)::Drama"), (3, 3, "No genres", "")]
