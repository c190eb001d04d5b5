"""Byte-level BPE encoding by merge replay over a corpus, and decoding.

The distinct words of a run of documents are laid out once, byte by byte. An
inverted index maps each mergeable token pair, named by the rank of its merge,
to the places where it stands. Merges are applied in rank order; each one
visits only its own places and updates only the neighbours it touches. The
token ids of a word then serve every place where the word occurs, and words
stay known for later documents of the same task.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from souqflow.llm.batches import add_columns, runs

#: How text is cut into the words that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as SPLIT means it; `re` alone would add the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of Latin letters that end at white space, an ASCII digit or an ASCII sign are words of SPLIT.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02c1"
#: A coarser and faster cut, none of whose boundaries SPLIT lacks.
RUNS = rf" ?[{LATIN}]++(?=[{SPACE}!-@\[-`{{-~]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Bytes of words and runs a task remembers; with more, it forgets all and starts anew.
KNOWN_BYTES = 128 << 20
#: What a remembered word takes beside its characters and ids, about.
ENTRY_BYTES = 200
#: Bytes of text that are looked up together (a longer text counts alone), and bytes
#: of new words whose merges are replayed together: a replay takes some 150 bytes for each.
TEXT_AT_ONCE, WORDS_AT_ONCE = 1 << 20, 1 << 18
#: Token ids decoded together; a longer document counts alone.
IDS_AT_ONCE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> SimpleNamespace:
    """What the replay looks up: `tokens`, the token bytes by rank, and the
    rank of every possible merge of two tokens, by its left token
    (`right_of[left][right]`) and by its right one (`left_of[right][left]`)."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    right_of: list[dict[int, int]] = [{} for _ in tokens]
    left_of: list[dict[int, int]] = [{} for _ in tokens]
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                right_of[left][right] = left_of[right][left] = rank
    return SimpleNamespace(tokens=tokens, ranks=ranks, right_of=right_of, left_of=left_of)


def replay(words: list[bytes], table: SimpleNamespace) -> list[bytes]:
    """Token ids of each word, packed as 32-bit numbers."""
    never = gap = len(table.tokens)  # no merge; the token before, between and after words
    codes = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8).astype(np.int64)
    gaps = np.cumsum([0, *(len(word) + 1 for word in words)])
    codes[gaps] = 256
    single = np.array([*(table.ranks[bytes([b])] for b in range(256)), gap])
    merges = np.full((257, 257), never)
    for left in range(256):
        for right, rank in table.right_of[single[left]].items():
            if len(table.tokens[right]) == 1:
                merges[left, table.tokens[right][0]] = rank

    token = single[codes].tolist()
    after = list(range(1, len(codes) + 1))  # next place that still starts a token
    before = list(range(-1, len(codes) - 1))
    first = np.append(merges[codes[:-1], codes[1:]], never)
    merge = first.tolist()  # rank of the merge of the tokens here and after
    # The index: places by the rank of their merge.
    index: list[list[int]] = [[] for _ in table.tokens]
    order = np.argsort(first, kind="stable")[: np.count_nonzero(first < never)]
    found, starts = np.unique(first[order], return_index=True)
    for rank, places in zip(found.tolist(), np.split(order, starts[1:])):
        index[rank] = places.tolist()

    now = 0
    while now < never:
        places, index[now] = index[now], []
        places.sort()
        right_of, left_of = table.right_of[now].get, table.left_of[now].get
        following = now + 1
        for k, i in enumerate(places):
            if merge[i] != now:  # one of the two tokens was merged away
                continue
            j = after[i]
            token[i], token[j], merge[j] = now, -1, never
            j = after[i] = after[j]
            before[j] = i
            h = before[i]
            right = merge[i] = right_of(token[j], never)
            left = merge[h] = left_of(token[h], never)
            if right < never:
                index[right].append(i)
            if left < never:
                index[left].append(h)
            if right < now or left < now:  # an earlier merge became possible: it goes first
                index[now] += places[k + 1 :]
                following = min(left, right)
                break
        now = following

    ids = np.array(token, np.int32)
    kept = (ids >= 0) & (ids != gap)
    packed, sizes = ids[kept].tobytes(), 4 * np.r_[0, np.cumsum(kept)][gaps]
    return [packed[i:j] for i, j in zip(sizes.tolist(), sizes[1:].tolist())]


def _spell(tokens: pa.Array, ids: pa.Array, ends: np.ndarray) -> pa.Array:
    """The bytes that runs of token ids stand for; `ends` holds the first start and every end."""
    # The bytes of all tokens in a row; only the bounds of the documents are new.
    _, bounds, data = tokens.take(ids).buffers()
    at = np.frombuffer(bounds, np.int32)[ends]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(at), data])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Append the token ids (array of int) of every whole text. Null and empty
    texts have none. Special tokens are ordinary text. With `decoded`, also
    append the bytes that the ids decode to, under that name; one step for
    both holds the tokens in memory only once."""
    sent = docs.sparkSession.sparkContext.broadcast(merge_table(read_ranks(ranks_path)))
    known: dict[str, bytes] = {}  # packed token ids of words and of runs of words
    held = [0]  # bytes of `known`, about

    def remember(words, ids):
        known.update(zip(words, ids))
        held[0] += ENTRY_BYTES * len(words) + 2 * sum(map(len, words)) + sum(map(len, ids))

    def compute(batch):
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        split, cut = regex.compile(SPLIT).findall, re.compile(RUNS).findall
        found = [cut(value or "") for value in batch.column(text).to_pylist()]
        distinct = set().union(*found)
        fresh = [run for run in distinct if run not in known]
        if held[0] > KNOWN_BYTES:
            known.clear()
            held[0] = 0
            fresh = list(distinct)
        inside = list(map(split, fresh))
        words = [word for word in set(chain.from_iterable(inside)) if word not in known]
        coded = [word.encode() for word in words]
        for start, end in runs(list(map(len, coded)), WORDS_AT_ONCE):
            remember(words[start:end], replay(coded[start:end], sent.value))
        several = [(run, b"".join(map(known.__getitem__, some))) for run, some in zip(fresh, inside) if len(some) > 1]
        remember([run for run, _ in several], [ids for _, ids in several])
        values = [b"".join(map(known.__getitem__, some)) for some in found]
        offsets = np.cumsum([0, *map(len, values)]) // 4
        ids = np.frombuffer(b"".join(values), np.int32)
        out = {name: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))}
        if decoded:
            out[decoded] = _spell(pa.array(sent.value.tokens, pa.binary()), pa.array(ids), offsets)
        return out

    added = f"`{name}` array<int>" + (f", `{decoded}` binary" if decoded else "")
    return add_columns(docs, text, compute, added, TEXT_AT_ONCE)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Append the bytes (binary) that the token ids stand for."""
    ranks = read_ranks(ranks_path)
    sent = encoded.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.__getitem__))

    def run(batches):
        tokens = pa.array(sent.value, pa.binary())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy()
            for start, end in runs(sizes.tolist(), IDS_AT_ONCE):
                part = batch.slice(start, end - start)
                values = _spell(tokens, part.column(ids).flatten(), np.cumsum(np.r_[0, sizes[start:end]]))
                yield pa.RecordBatch.from_arrays([*map(part.column, schema.names[:-1]), values], names=schema.names)

    kept = encoded.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.BinaryType())])
    return kept.mapInArrow(run, schema)


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE rank file in a tokenizer folder (default: the folder
    that the environment variable TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
