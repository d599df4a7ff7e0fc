import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tickforge.llm import bpe


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_transducer_equals_tiktoken_on_random_text(rank_file):
    with open(rank_file, "rb") as f:
        lines = f.read()
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=bpe.read_ranks(lines))
    machine, split = bpe.transducer(lines), regex.compile(bpe.SPLIT_PATTERN)
    rng = random.Random(5)
    odd = [chr(c) for c in (0, 9, 10, 28, 32, 39, 46, 48, 65, 97, 115, 133, 160, 233, 0x660, 0x2028,
                            0x4e00, 0x1f600)]
    for alphabet in (odd, list("abcdeinorstuh"), ["the", "ing", "er", "0f", "  ", "-"], ["a"], ["="]):
        for _ in range(300):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
            ids = machine.encode(text, split)
            assert ids.tolist() == plain.encode_ordinary(text)
            assert bpe.decode_stream(pa.array(ids), bpe.vocabulary(lines)) == text


def test_full_tables_are_rebuilt_without_changing_results(rank_file):
    with open(rank_file, "rb") as f:
        machine = bpe.Transducer(bpe.read_ranks(f.read()))
    words = [f" w{i}thering{i * 7}" for i in range(300)]
    want = [machine.encode_word(w.encode()) for w in words]
    machine.kept_states = 5
    assert [machine.encode_word(w.encode()) for w in words] == want


def test_word_table_stays_within_its_bound(rank_file):
    with open(rank_file, "rb") as f:
        ranks = bpe.read_ranks(f.read())
    machine, split = bpe.Transducer(ranks, kept_words=10), regex.compile(bpe.SPLIT_PATTERN)
    text = " ".join(f"w{i}" for i in range(100)) * 2
    assert machine.encode(text, split).tolist() == bpe.Transducer(ranks).encode(text, split).tolist()
    assert len(machine.words) + len(machine.words.older) <= 20


def test_round_trip_of_odd_rows(spark, rank_file):
    rows = [(1, None), (2, ""), (3, "A  b\n\n<|endoftext|> é‍"), (3, "x" * 40_000), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(
        spark.sql("select 7L, cast(X'61FFC3' as string)"))
    codec = bpe.BytePairCodec(spark, rank_file, keep_tables=False)
    out = codec.decode(codec.encode(docs), bytes_col="back")
    same = F.col("back") == F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    assert out.filter(same).count() == 6
    assert out.limit(0).count() == 0


def test_round_trip_of_documents(spark, data_dir, rank_file):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    codec = bpe.BytePairCodec(spark, rank_file)
    out = codec.decode(codec.encode(docs), bytes_col="back")
    assert out.filter(F.col("back").cast("string") != F.col("text")).count() == 0
