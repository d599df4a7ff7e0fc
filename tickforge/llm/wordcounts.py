"""Word counts of large corpora, added up within each task before anything is shuffled."""

from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

ENTRIES_AT_ONCE = 1_000_000


def word_counts(docs: DataFrame, keys: list[str], text_col: str,
                words: Callable[[bytes], list[bytes]]) -> DataFrame:
    """(keys, word, n, docs, named): occurrences of each word, and texts that hold it, per key.

    `words` cuts a UTF-8 text. Counts are partial: a word can come back once from every task, or
    more often from a task that holds more words than fit in memory. Keys must be strings. `named` is
    false where another row of the same task names the word already, so the words in use can be
    listed from fewer rows.
    """
    schema = StructType([StructField(k, StringType()) for k in keys] + [
        StructField("word", StringType()), StructField("n", LongType()),
        StructField("docs", LongType()), StructField("named", BooleanType())])

    def count(batches):
        times, texts = defaultdict(Counter), defaultdict(Counter)
        held = 0
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            for row, text in enumerate(batch.column(text_col)):
                found = words(text.as_buffer().to_pybytes() if text.is_valid else b"")
                key = tuple(c[row] for c in columns)
                held -= len(times[key])
                times[key].update(found)
                texts[key].update(set(found))
                held += len(times[key])
                if held > ENTRIES_AT_ONCE:
                    yield from emit(times, texts)
                    held = 0
        yield from emit(times, texts)

    def emit(times, texts):
        before = set()
        while times:
            key, found = times.popitem()
            seen = texts.pop(key)
            column = pa.array(list(found), pa.binary()).view(pa.string())
            named = pa.array([w not in before for w in found], pa.bool_())
            before.update(found)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([k] * len(found), pa.string()) for k in key), column,
                 pa.array(list(found.values()), pa.int64()),
                 pa.array([seen[w] for w in found], pa.int64()), named], names=schema.names)

    return docs.select(*keys, text_col).mapInArrow(count, schema)
