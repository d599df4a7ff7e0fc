"""Byte-level BPE encoding and decoding of whole texts with a published rank file.

Encoding runs a finite-state transducer that is determinised as texts ask for it. A state stands
for the bytes read since the last emitted token. A token is emitted once every way in which the
word may go on agrees on it, so a state never holds more than a few tokens' bytes. It rests on two
properties of BPE: the encoding of a word's prefix ends in exactly one token, and a token may
follow another exactly if merging the two alone leaves them as they are.
"""

import base64
import codecs
import gc
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tickforge.llm.common import map_column

# How the published byte-level vocabularies cut a text into words; merges never cross a cut.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cuts for ASCII texts, which the standard library's engine makes faster.
ASCII_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")
KEPT_WORDS = 120_000
KEPT_STATES = 150_000
DECODE_TOKENS = 8192
NEVER = float("inf")
ASCII_SPLIT = re.compile(ASCII_PATTERN, re.ASCII)


class State(dict):
    """Maps the next byte to (whole, emitted, next state); unseen bytes are worked out once.

    If the pending bytes and the next one are a token, it is `whole`, and the move holds only if
    that token may follow the last emitted one; else the move is under the byte's complement.
    """

    __slots__ = ("machine", "pending", "ends", "paths", "starts")

    def __init__(self, machine, pending=b"", ends=(), paths=(1,), starts=(0,)):
        """ends: the token that ends at each pending byte. paths: for each position the positions
        between the tokens up to it, as bits. starts: positions where an unfinished token may
        start. Entries that no unfinished token builds on are None and 0."""
        self.machine, self.pending, self.ends = machine, pending, ends
        self.paths, self.starts = paths, starts

    def tokens(self) -> tuple[int, ...]:
        """Tokens of the pending bytes, if the word ends here."""
        return tokens_between(self.ends, self.paths[-1])

    def __missing__(self, key: int):
        m, ends, paths = self.machine, self.ends, self.paths
        pending = self.pending + bytes((key if key >= 0 else ~key,))
        token, start, size, starts = None, 0, len(pending), []
        for s in self.starts:
            tail = pending[s:]
            if token is None and (found := m.ranks.get(tail)) is not None and (
                    m.may_follow(ends[s - 1], found) if s else key >= 0):
                token, start = found, s
            if tail in m.prefixes:
                starts.append(s)
        common = used = new = paths[start] | 1 << size
        for s in starts:
            common, used = common & paths[s], used | paths[s]
        agreed = common.bit_length() - 1
        if agreed == size:
            following = m.start
        else:
            rest = (pending[agreed:], tuple([t if used >> i & 1 else None for i, t in enumerate(
                (*ends[agreed:], token), agreed + 1)]))
            if (following := m.states.get(rest)) is None:
                following = m.states[rest] = State(
                    m, *rest, tuple([p >> agreed if used >> i & 1 else 0 for i, p in enumerate(
                        (*paths[agreed:], new), agreed)]),
                    tuple([s - agreed for s in (*starts, size)]))
        self[key] = move = (m.ranks.get(pending), tokens_between((*ends, token), (*paths, new)[agreed]),
                            following)
        return move


def tokens_between(ends: tuple, cuts: int) -> tuple[int, ...]:
    """The tokens that end at the positions given as bits."""
    return tuple([t for i, t in enumerate(ends, 1) if cuts >> i & 1])


class Words(dict):
    """Maps words to their token ids, as packed 32-bit integers.

    Full, it starts anew, but words used since the last time stay at hand.
    """

    def __init__(self, encode_word, kept: int):
        self.encode_word, self.kept, self.older = encode_word, kept, {}

    def __missing__(self, word: str) -> bytes:
        if (known := self.older.get(word)) is None:
            ids = self.encode_word(word.encode("utf-8", "surrogateescape"))
            known = array("i", ids).tobytes()
        if len(self) >= self.kept:
            self.older = dict(self)
            self.clear()
        self[word] = known
        return known


class Transducer:
    """A word's bytes in, token ids out. Its tables stay bounded: full ones are built anew."""

    def __init__(self, ranks: dict[bytes, int], kept_states: int = KEPT_STATES, kept_words: int = KEPT_WORDS):
        self.kept_states, self.kept_words = kept_states, kept_words
        self.ranks, self.token_bytes = ranks, {i: b for b, i in ranks.items()}
        self.prefixes = {b[:n] for b in ranks for n in range(len(b) + 1)}
        self.forget()

    def forget(self) -> None:
        """Let go of all that was worked out from texts."""
        self.edges, self.pairs, self.words = {}, {}, Words(self.encode_word, self.kept_words)
        self.restart()

    def restart(self) -> None:
        """Forget all states. They refer to each other in circles, so they are collected here."""
        self.start = State(self)
        self.states = {(b"", ()): self.start}
        gc.collect()

    def edge_pieces(self, token: int) -> tuple[list, list]:
        """First and last piece of a token while it is merged, each with the rank that ends it."""
        if (known := self.edges.get(token)) is None:
            word, first, last = self.token_bytes[token], [], []
            parts = [word[i:i + 1] for i in range(len(word))]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i)
                              for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self.edges[token] = [*first, (word, NEVER)], [*last, (word, NEVER)]
        return known

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging the bytes of a and b together still ends in a and b."""
        pair = a << 32 | b
        if (known := self.pairs.get(pair)) is None:
            if len(self.pairs) >= self.kept_states:
                self.pairs.clear()
            known = self.pairs[pair] = self.stay_apart(a, b)
        return known

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether no merge across the border comes before the merges that complete a and b."""
        left, right, i, j = self.edge_pieces(a)[1], self.edge_pieces(b)[0], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            across = self.ranks.get(x + y, NEVER)
            if across < x_ends and across <= y_ends and across < NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        if word in self.ranks:
            return (self.ranks[word],)
        if len(self.states) >= self.kept_states:
            self.restart()
        ids, state, last, pairs = [], self.start, None, self.pairs
        for byte in word:
            whole, out, following = state[byte]
            if whole is not None and last is not None:
                if (apart := pairs.get(last << 32 | whole)) is None:
                    apart = self.may_follow(last, whole)
                if not apart:
                    _, out, following = state[~byte]
            if out:
                ids += out
                last = out[-1]
            state = following
        return (*ids, *state.tokens())

    def encode(self, text: str, split) -> np.ndarray:
        if split.pattern == SPLIT_PATTERN and text.isascii():
            split = ASCII_SPLIT
        return np.frombuffer(b"".join(map(self.words.__getitem__, split.findall(text))), np.int32)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of `<base64 token> <rank>`."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def transducer(lines: bytes, kept_states: int = KEPT_STATES, kept_words: int = KEPT_WORDS) -> Transducer:
    return Transducer(read_ranks(lines), kept_states, kept_words)


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> pa.Array:
    """Token bytes by id."""
    ranks = read_ranks(lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return pa.array(tokens, pa.binary())


def decode_stream(ids: pa.Array, tokens: pa.Array) -> str:
    """Text of a token sequence, a block at a time; characters cut by a block's end are completed
    by the next. Bytes that are not UTF-8 survive as surrogate escapes."""
    machine, text = codecs.getincrementaldecoder("utf-8")("surrogateescape"), []
    for at in range(0, len(ids), DECODE_TOKENS):
        block = tokens.take(ids.slice(at, DECODE_TOKENS))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(block)], block), b"")
        text.append(machine.decode(joined[0].as_py()))
    return "".join(text) + machine.decode(b"", final=True)


class BytePairCodec:
    """Adds token ids to documents, or texts to token ids. The driver reads the rank file once.

    keep_tables: whether Python workers keep the transducer's tables, up to 200 MB each, for later
    tasks. That is a tenth faster, but leaves less memory to a job's other steps.
    kept_states, kept_words: how many states and words a table holds before it is built anew, at about
    1 KB and, as it may be kept twice, 0.4 KB each. They bound a worker's memory and don't change the ids.
    """

    def __init__(self, spark: SparkSession, rank_file: str, split_pattern: str = SPLIT_PATTERN,
                 keep_tables: bool = True, kept_states: int = KEPT_STATES, kept_words: int = KEPT_WORDS):
        with open(rank_file, "rb") as f:
            self.lines = spark.sparkContext.broadcast(f.read())
        self.split_pattern = split_pattern
        self.keep_tables, self.kept = keep_tables, (kept_states, kept_words)

    def encode(self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
        """`docs` with an array<int> of each text's token ids, in place of any column of that name.

        NULL and empty texts give an empty array.
        """
        lines, pattern, kept = self.lines, self.split_pattern, self.kept

        def encoded(texts: pa.Array) -> pa.Array:
            machine, split = transducer(lines.value, *kept), regex.compile(pattern)
            gc.disable()  # the many states would be searched for garbage over and over
            try:
                rows = [machine.encode((t or b"").decode("utf-8", "surrogateescape"), split)
                        for t in texts.cast(pa.binary()).to_pylist()]
            finally:
                gc.enable()
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))

        done = None if self.keep_tables else lambda: transducer(lines.value, *kept).forget()
        return map_column(docs, text_col, ids_col, ArrayType(IntegerType()), encoded, done)

    def decode(self, docs: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
        """`docs` with the UTF-8 bytes of each array<int> of token ids; NULL gives no bytes."""
        lines = self.lines

        def decoded(rows: pa.Array) -> pa.Array:
            tokens = vocabulary(lines.value)
            return pa.array([decode_stream(r.values, tokens).encode("utf-8", "surrogateescape")
                             if r.is_valid else b"" for r in rows], pa.binary())

        return map_column(docs, ids_col, bytes_col, BinaryType(), decoded)
