"""Zip archives read back line for line, including empty lines and carriage returns."""

from __future__ import annotations

import os
import uuid
import zipfile

from ratingfx.runtime import checkpoint_root
from ratingfx.sources.archives import read_archive_lines


def test_archive_round_trip(spark):
    root = checkpoint_root(spark)
    local = (root[len("file:"):] if root.startswith("file:") else root) + f"/ratingfx-tests/{uuid.uuid4().hex}"
    os.makedirs(local)
    # Made-up member contents.
    members = {
        "a.dat": ["1::2::3.0::4", "", "5::6::4.5::7\r", "Ärger::ünïcode"],
        "b.dat": ["only line"],
    }
    for name, lines in members.items():
        with zipfile.ZipFile(f"{local}/{name}.zip", "w", compression=zipfile.ZIP_DEFLATED) as zf:
            zf.writestr(name, "".join(line + "\n" for line in lines).encode("utf-8"))
    got = sorted(tuple(r) for r in read_archive_lines(spark, local).collect())
    expected = sorted(
        (f"{name}.zip", name, i + 1, line) for name, lines in members.items() for i, line in enumerate(lines)
    )
    assert got == expected


def test_member_filter(spark):
    root = checkpoint_root(spark)
    local = (root[len("file:"):] if root.startswith("file:") else root) + f"/ratingfx-tests/{uuid.uuid4().hex}"
    os.makedirs(local)
    with zipfile.ZipFile(f"{local}/bundle.zip", "w") as zf:
        zf.writestr("ratings.dat", "1::2::3.0::4\n")
        zf.writestr("movies.dat", "2::Film (1999)::Drama\n")
    got = [tuple(r) for r in read_archive_lines(spark, local, members="ratings*").collect()]
    assert got == [("bundle.zip", "ratings.dat", 1, "1::2::3.0::4")]
