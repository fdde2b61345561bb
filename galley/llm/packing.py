"""Packing tokenized documents into sequences of one fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from galley.llm.exchange import one_array
from galley.llm.storage import written
from galley.llm.words import small_batches

TOKENIZER_FILE = "word_bpe_49k.json"
_WORD_END = "</w>"


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins text across white space.

    Most words of a corpus occur again and again, so ids are worked out once a
    word and kept in a table of bounded size.
    """

    def __init__(self, definition: str, most: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        size = self.tokenizer.get_vocab_size()
        self.ends = np.zeros(size, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, plain: list[str]) -> None:
        """Encode words of letters, many to a text; their last tokens tell them apart."""
        parts = [plain[i:i + 64] for i in range(0, len(plain), 64)]
        for part, ids in zip(parts, self._encode([" ".join(p) for p in parts])):
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part):
                self.known.update(zip(part, (x.tobytes() for x in np.split(ids, cuts[:-1]))))
            else:
                self.known.update(zip(part, (x.tobytes() for x in self._encode(part))))

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        known, split, plain, other = self.known, {}, {}, []
        for word in words:
            if word not in known:
                head = word.rstrip(punctuation)
                tail = word[len(head):]
                # After letters, marks are tokens of their own.  Few capitals, such as a dotted I, get an accent apart in
                # lower case, and the marks join that.
                if tail and head.isalpha() and (head.isascii() or head.lower().isalpha()):
                    split[word] = head = head.lower() if head.isascii() else head
                    if tail not in known:
                        other.append(tail)
                if (word in split or not tail) and head.isalpha():
                    if head not in known:
                        plain[head] = None
                else:
                    other.append(word)
        self._learn(list(plain))
        other = list(dict.fromkeys(other))
        known.update(zip(other, (x.tobytes() for x in self._encode(other))))
        return [known[split[w]] + known[w[len(split[w]):]] if w in split else known[w] for w in words]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by id 0, and where each text starts."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        word_ids = self._word_ids(coded.dictionary.to_pylist())
        width = np.dtype(self.kind).itemsize
        sizes = np.fromiter(map(len, word_ids), np.int64, len(word_ids)) // width
        flat = np.frombuffer(b"".join(word_ids), self.kind)
        firsts = np.cumsum(sizes) - sizes

        word = coded.indices.to_numpy()
        lengths = np.append(0, np.cumsum(sizes[word]))
        words_to = np.cumsum(np.append(0, pc.list_value_length(split).fill_null(0).to_numpy()))
        # The ids before a word are those of the words before it and one end for each text before it.
        doc = np.repeat(np.arange(len(texts)), np.diff(words_to))
        out = np.zeros(lengths[-1] + len(texts), self.kind)
        step = np.repeat(firsts[word] - lengths[:-1], sizes[word])
        source = step + np.arange(lengths[-1])
        out[np.arange(lengths[-1]) + np.repeat(doc, sizes[word])] = flat[source]
        return out, lengths[words_to] + np.arange(len(texts) + 1)


@cache
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer in a Python worker, so that later tasks find the words it has seen."""
    return WordEncoder(definition)


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, longest first, each into the smallest gap that holds it.

    Pieces of one length are alike, and so are sequences with one gap.  So a
    round takes a whole class of pieces, finds the next gap that is large
    enough, places as many as fit there by rank, and moves those sequences to
    their new gap.  A row (length, rank, per, sequence, offset) says that from
    this rank on, ``per`` pieces go to each sequence from this one on.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, gap = counts[length], 0, length
        while left:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if gap < capacity:
                first, number = gaps[gap].pop()
            else:
                first, number = opened, -(-left // (capacity // length))
                opened += number
            per = min(gap // length, left)
            used = min(number, left // per)
            rows.append((length, rank, per, first, capacity - gap))
            if used < number:
                if gap < capacity:
                    gaps[gap].append((first + used, number - used))
                else:
                    opened = first + used
            if rest := gap - per * length:
                gaps[rest].append((first, used))
            left, rank, gap = left - used * per, rank + used * per, length
    return np.array(rows, np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str, text: str) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each with its rank among those of its length in its part."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = word_encoder(definition), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in small_batches(batches, text):
            ids, starts = encoder.ids(one_array(pa.chunked_array([batch[text]])))
            size = np.diff(starts)
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(size[doc] - start, capacity)
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - first
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            bounds = np.append(starts[doc] + start, starts[-1]) * ids.itemsize
            yield pa.RecordBatch.from_arrays([
                batch[key].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                pa.array(np.full(len(doc), part)), pa.array(rank), pa.array(np.full(len(doc), ids.itemsize), pa.int32()),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]),
            ], names=[key, "piece", "start", "length", "part", "rank", "width", "token_ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, part long, rank long, width int, token_ids binary"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of ``capacity`` ids as best fit finds.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words don't cross
    white space; only the Spark driver reads it.  A document is its ids, without
    special tokens, and id 0.  Only longer ones are cut, into pieces of
    ``capacity`` ids and a last one with the rest.  Returns a row for each piece:
    ``key``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset`` (its place in the sequence, without gaps from 0).

    Pieces are counted by length.  With at most ``capacity`` classes, rounds of
    best fit on whole classes cost the same for any number of documents; a
    piece then finds its place by its length and its rank in that class.

    Null and empty texts are documents of one id.  Repeated rows and null keys
    are packed like any others.  No rows give no sequences.
    """
    pieces = written(tokenized_pieces(docs, tokenizer, capacity, key, text), "token-pieces")
    by_part = written(pieces.groupBy("length", "part").count(), "piece-lengths")
    plan = best_fit_plan({r[0]: r[1] for r in by_part.groupBy("length").agg(F.sum("count")).collect()}, capacity)
    starts = (plan[:, 0] << 48) + plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = batch["rank"].to_numpy() + batch["first"].to_numpy()
            row = plan[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
            nth = rank - row[:, 1]
            kind = np.dtype(f"<u{batch['width'][0].as_py()}") if len(batch) else np.dtype("<u4")
            ids = np.frombuffer(b"".join(batch["token_ids"].to_pylist()), kind).astype("<u4")
            bounds = np.append(0, np.cumsum(length)).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                batch[key], batch["piece"], batch["start"], batch["length"],
                pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
                pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length),
            ], names=[key, "piece", "start", "length", "token_ids", "sequence_id", "offset"])

    kind = docs.schema[key].dataType.simpleString()
    return pieces.join(firsts.hint("shuffle_hash"), ["length", "part"]).mapInArrow(
        place, f"`{key}` {kind}, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
    )
