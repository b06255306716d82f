"""Token operators against the tokenizer libraries, on texts made up for the test."""


import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatline.llm import range_coding, token_files
from beatline.llm.byte_bpe import ByteBpe, decode_ids, default_vocabulary, encode_text, merge_bytes, read_rank_file
from beatline.llm.packing import pack
from beatline.llm.pretokens import split_texts
from beatline.llm.token_counts import count_tokens
from beatline.llm.token_files import read_token_files, write_token_files
from beatline.llm.tokenizer_file import read_tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "\n\n  x", "It's we'll 'tis  o'clock!'s", "naïve Straße 東京   \x1c 12345", "a <|endoftext|> b<|startoftext|>",
    "ΣΊΣΥΦΟΣ İstanbul", "x" * 9000, "word " * 3000, "same text", "same text", "tab\tand\r\nline  ", "🙂🙂 é",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def test_byte_bpe_equals_the_library_and_round_trips(spark, docs):
    ranks = read_rank_file(default_vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteBpe(ranks).ranks, special_tokens={})
    rows = docs.select("text", encode_text(F.col("text"), ranks).alias("coded")).withColumn("back", decode_ids(F.col("coded"), ranks)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert list(row["coded"]) == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()
    assert docs.limit(0).select(encode_text(F.col("text"), ranks)).collect() == []


def test_regular_words_of_one_length_are_told_apart():
    signs = "a"
    while len(signs) < 1024:
        signs += signs.translate(str.maketrans("ab", "ba"))
    texts = [signs, signs.translate(str.maketrans("ab", "ba"))]
    ranks = read_rank_file(default_vocabulary("byte_bpe_multi_50k.tiktoken"))
    coder = ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    ids, lengths = coder.encode(texts)
    assert ids.tolist() == library.encode_ordinary(texts[0]) + library.encode_ordinary(texts[1]) and len(lengths) == 2
    assert len(set(split_texts(texts).hashes.tolist())) == 2


def test_merging_joins_the_lowest_rank_first_and_ties_from_the_left():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aaa": 4}
    assert merge_bytes(b"aaab", ranks) == [2, 3]
    assert merge_bytes(b"aaaaa", ranks) == [2, 4]


def test_token_counts_equal_the_library(docs):
    path = default_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in docs.select("text", count_tokens(F.col("text"), read_tokenizer_file(path)).alias("n")).collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False)), row["text"]


def _ids(end: int) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(default_vocabulary("byte_bpe_50k.json"))
    return {3 * i: np.array([*library.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in enumerate(TEXTS)}


def test_token_files_keep_every_id_in_the_order_of_documents(spark, docs, tmp_path):
    tokenizer = read_tokenizer_file(default_vocabulary("byte_bpe_50k.json"))
    write_token_files(docs, str(tmp_path / "tokens"), tokenizer, end_id=0)
    rows, start = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect()), 0
    assert [r["doc_id"] for r in rows] == list(_ids(0))
    for row, ids in zip(rows, _ids(0).values()):
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packed_sequences_are_full_and_hold_each_id_once(docs):
    tokenizer, ids = read_tokenizer_file(default_vocabulary("byte_bpe_50k.json")), _ids(1)
    pieces = pack(docs, tokenizer, length=64).collect()
    for p in pieces:
        assert bytes(p["ids"]) == ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes() and p["doc_tokens"] == len(ids[p["doc_id"]])
    assert sum(p["length"] for p in pieces) == sum(map(len, ids.values()))
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(ends[i] == 64 for i in range(max(ends)))
    assert pack(docs.limit(0), tokenizer).count() == 0


def test_readers_hold_few_blocks_of_ids_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ENCODING_CHARS", 1)
    docs = spark.createDataFrame([(i, "one block each") for i in range(50)], "doc_id long, text string").coalesce(1)
    tokenizer = read_tokenizer_file(default_vocabulary("byte_bpe_50k.json"))
    write_token_files(docs, str(tmp_path / "tokens"), tokenizer)
    for table in (pack(docs, tokenizer), read_token_files(spark, str(tmp_path / "tokens"))):
        files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in table.inputFiles() if "frequencies" not in name]
        assert sum(f.num_rows for f in files) == 50
        assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 8


@pytest.mark.parametrize("n", [1, 63, 64, 4097, 300_001])
def test_range_coding_round_trips_and_notices_damage(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype(np.uint32)
    table = range_coding.FrequencyTable(*np.unique(ids, return_counts=True))
    segments = range_coding.encode(ids, table)
    assert (np.concatenate([range_coding.decode(s, table) for s in segments]) == ids).all()
    segments[0].states = bytes([segments[0].states[0] ^ 1]) + segments[0].states[1:]
    with pytest.raises(ValueError, match="checksum"):
        range_coding.decode(segments[0], table)
