"""Chat packs, web archives and shards as exact round trips on small odd rows."""

import glob
import gzip
import hashlib
import io
import os
import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ratingfx.llm import chat, shards, warc
from ratingfx.runtime import checkpoint_root

# Made-up turns that look like the control strings of chat templates.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", r"<\|end|\>", r"<\\|>", "", None, "<s>", "[\\INST]", "|>", "é" * 50]


def test_escaping_is_reversible():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice(["<", "|", ">", "\\", "s>", "/", "[", "]", "INST", "a"]) for _ in range(rng.randrange(12)))
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text) and "|>" not in chat.escape(text)


def test_conversations_survive_packing_and_share_turns(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", "same start" if t == 0 else TRICKY[(c + t) % len(TRICKY)])
            for c in range(60) for t in range(1 + c % 5)] + [(None, 0, None, "x"), (99, None, "assistant", "last"), (99, 1, "user", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = chat.pack_conversations(turns, limit=400)
    by_id = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] is None, r[1] or 0)):
        by_id.setdefault(c, []).append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.read_packs(packs).collect()}
    assert set(got) == set(by_id)
    for c, said in by_id.items():
        learnt = "".join(t for role, t in said if role == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars) == (len(said), len(learnt))
        assert got[c].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    for pack in packs.collect():
        starts = [s for s in pack.segments if not s.ancestors]
        assert len(starts) == len({tuple(pack.tokens[s.start:s.end]) for s in starts})
    assert chat.pack_conversations(turns.limit(0)).count() == 0


def test_archives_are_read_alike_in_any_split(spark):
    rng = random.Random(6)
    big = "".join(rng.choice("abcdefgh<>é") for _ in range(40_000))
    rows = [(k, f"http://x.example/{k}\n é", rng.choice([None, "", "short", "same" * 400, big, big[:rng.randrange(30_000)]])) for k in range(60)]
    rows += [(None, None, "same" * 400), (7, "u", "repeated id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{checkpoint_root(spark)}/archives-test/{rng.random()}"
    files = warc.write_archives(pages, folder, file_bytes=100_000)
    want = sorted((str(i), hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for i, _, h in rows)
    for split in (997, 50_000, 10_000_000):
        found = warc.read_archives(files, folder, split_bytes=split).collect()
        assert sorted((str(r.page_id), r.payload_digest, r.payload_bytes) for r in found) == want
    largest = max(i for i, _, h in rows if i is not None and h == "same" * 400)
    same = [r for r in found if r.payload_digest == hashlib.sha1(b"same" * 400).hexdigest()]
    assert {r.refers_to for r in same if r.page_id not in (None, largest)} == {largest}
    assert {r.record_type for r in same if r.page_id in (None, largest)} == {"response"}
    name = files.first()["name"]
    with open(os.path.join(folder.removeprefix("file:"), name), "rb") as source:
        assert gzip.decompress(source.read()).startswith(b"WARC/1.1\r\n")


def _foreign_record(kind: str, block: bytes, *more: str) -> bytes:
    head = "\r\n".join(["WARC/1.0", f"warc-type: {kind}", f"WARC-RECORD-ID:<urn:uuid:{kind}>", *more, f"content-length:   {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_crawlers_are_read_alike_in_any_split(spark):
    page = b"<p>" + bytes(range(256)) * 9
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;note=1\r\n%s\r\n" % (len(c), c) for c in (packed[:100], packed[100:])) + b"0\r\n\r\n"
    http = "Content-Type: application/http; msgtype=response"
    sha1 = hashlib.sha1(page).digest()
    # Made-up records as other crawlers write them.
    records = {
        "warcinfo": (_foreign_record("warcinfo", b"software: other\r\n", "Content-Type: application/warc-fields"), b"software: other\r\n"),
        "request": (_foreign_record("request", b"GET / HTTP/1.1\r\nhost: x.example\r\n\r\n", http), b""),
        "response": (_foreign_record("response", b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\nCONTENT-encoding: gzip\r\n\r\n" + chunks,
                                     http, "WARC-Target-URI: http://x.example/"), page),
        "resource": (_foreign_record("resource", page, "Content-Type: text/html", "x-folded: a", " b"), page),
        "metadata": (_foreign_record("metadata", b""), b""),
        "revisit": (_foreign_record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To: <urn:uuid:response>",
                                    f"WARC-Payload-Digest: sha1:{sha1.hex()}"), None),
    }
    # The fields may tell of an encoding that the crawler has already taken off.
    plain = _foreign_record("response", b"HTTP/1.1 200 OK\r\ncontent-encoding: gzip\r\ntransfer-encoding: chunked\r\n\r\n" + page, http)
    data = b"".join(r for r, _ in records.values()) + plain
    folder = tempfile.mkdtemp(prefix="archive-", dir=checkpoint_root(spark).removeprefix("file:"))
    with open(os.path.join(folder, "other.warc.gz"), "wb") as out:
        out.write(data)
    files = spark.createDataFrame([("other.warc.gz", len(data))], "name string, bytes long")
    want = sorted([(kind, payload) for kind, (_, payload) in records.items()] + [("response", page)], key=str)
    for split in (61, 700, 10_000_000):
        found = warc.read_archives(files, folder, split_bytes=split).collect()
        assert sorted([(r.record_type, None if r.payload is None else bytes(r.payload)) for r in found], key=str) == want
    again = next(r for r in found if r.record_type == "revisit")
    assert (again.payload_digest, again.payload_bytes, again.refers_to_record) == (sha1.hex(), None, "<urn:uuid:response>")
    assert {r.page_id for r in found} == {None}


def test_archives_inside_records_are_not_records():
    inner = gzip.compress(b"WARC/1.1\r\ninner", 0)
    data = b"".join(gzip.compress(b"WARC/1.1\r\n" + body, 0) for body in (b"one", inner + b"tail", b"three"))
    for start in range(0, len(data), 7):
        found = list(warc.members(io.BytesIO(data), len(data), start, len(data)))
        assert all(f[10:] in (b"one", inner + b"tail", b"three") for f in found)


def test_curve_visits_neighbours():
    table = shards.curve_table(3, 2)
    cells = sorted(range(64), key=table.__getitem__)
    assert sorted(table) == list(range(64))
    for a, b in zip(cells, cells[1:]):
        assert sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4)) == 1


def test_runs_are_even_and_gapless(spark):
    for count in (0, 1, 39, 1000):
        rows = spark.range(count).select((F.col("id") % 3).alias("curve"), "id")
        got = shards.cut_runs(rows, ["curve"], 40).collect()
        by_shard = {}
        for r in got:
            by_shard.setdefault(r.shard, []).append(r.slot)
        assert len(got) == count and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
        sizes = [len(by_shard.get(k, [])) for k in range(40)]
        assert max(sizes) - min(sizes) <= 1


def test_filters_skip_most_shard_files(spark):
    rng = random.Random(8)
    rows = spark.createDataFrame([tuple(rng.randrange(1000) for _ in range(3)) for _ in range(20_000)], "a long, b long, c long")
    placed = shards.cut_runs(shards.curve_positions(rows, {c: F.col(c) for c in "abc"}), ["curve"], 64)
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/shards-test-{rng.random()}"
    shards.write_shards(placed, folder)
    files = [pq.ParquetFile(p).metadata for p in glob.glob(f"{folder}/shard=*/*.parquet")]
    assert sum(f.num_rows for f in files) == 20_000 and len(files) >= 64

    def read(*columns: str) -> float:
        """Share of the files that may hold values from 500 to 520 in all ``columns``."""
        def may(file, column):
            stats = [file.row_group(g).column(file.schema.names.index(column)).statistics for g in range(file.num_row_groups)]
            return min(s.min for s in stats) <= 520 and max(s.max for s in stats) >= 500

        return sum(all(may(f, c) for c in columns) for f in files) / len(files)

    assert max(read(c) for c in "abc") < 0.5 and read("a", "b") < 0.25 and read("a", "b", "c") < 0.1
    assert spark.read.parquet(folder).select("a", "b", "c").exceptAll(rows).count() == 0


def test_curve_positions_of_missing_and_equal_values(spark):
    rows = spark.createDataFrame([(None, 1), (5, 1), (5, 1), (9, None)], "a long, b long")
    found = shards.curve_positions(rows, {"a": F.col("a"), "b": F.col("b")}).collect()
    assert len(found) == 4 and all(r.curve is not None for r in found)
    assert shards.curve_positions(rows.limit(0), {"a": F.col("a")}).count() == 0
