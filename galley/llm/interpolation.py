"""Scoring texts with a language model by deleted interpolation."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.llm.exchange import QUESTION, answered, group_of, groups_for, lined_up, lowest_key, one_array, questions, summed
from galley.llm.storage import written
from galley.llm.words import mix, word_hashes

# A document has one of three uses: it is only scored, its n-grams are counted, or it is
# held out to learn the weights (its n-grams are counted afterwards as well).
SCORED, COUNTED, HELD_OUT = 0, 1, 2
HELD_OUT_SHARE = 7

_END, _BEGIN = np.uint64(0x656E64), np.uint64(0x626567696E)
_ASK = np.dtype([("count", "<u4"), ("word", "u1")])
_COUNTS = np.dtype([("all", "<u4"), ("kept", "<u4")])
_PAIRS = 64  # buckets from here on are for contexts of two words
_STEPS = 4  # probabilities are told apart by quarters of a power of two when weights are learned


class _Tokens:
    """The tokens of a group's texts with the keys of their words, word pairs and triples."""

    def __init__(self, texts: pa.Array):
        words, starts = word_hashes(texts, lower=True)
        docs = len(texts)
        self.bounds = starts + np.arange(docs + 1)
        ends = self.bounds[1:] - 1
        tokens = np.full(self.bounds[-1], _END, np.uint64)
        plain = np.ones(len(tokens), bool)
        plain[ends] = False
        tokens[plain] = words
        self.first = self.bounds[:-1]
        before = np.roll(tokens, 1)
        before[self.first] = _BEGIN
        pairs = mix(mix(before) + np.uint64(3) * tokens)
        self.later = np.ones(len(tokens), bool)  # a text's first token has no triple
        self.later[self.first] = False
        triples = mix(np.roll(pairs, 1) + np.uint64(5) * tokens)[self.later]
        self.grams = mix(tokens), pairs, triples

    def question(self, group: int, buckets: int, owners: range, counts: bool) -> pa.Table:
        """Ask the buckets ``owners`` for the n-grams that they own."""
        low, high = (np.uint64(min(lowest_key(b, buckets), (1 << 64) - 1)) for b in (owners.start, owners.stop))
        last = owners.stop == buckets
        words, *others = (k[(k >= low) & (last | (k < high))] for k in self.grams)
        keys, count = summed(np.concatenate([words, *others]))
        extra = np.zeros(len(keys), _ASK)
        extra["count"] = count if counts else 0
        extra["word"][np.searchsorted(keys, summed(words)[0])] = 1
        return questions(group, keys, buckets, extra)

    def line_up(self) -> None:
        """Find each n-gram's place among the sorted distinct ones, in which the answers come."""
        place = np.unique(np.concatenate(self.grams), return_inverse=True)[1]
        self.word, self.pair, self.triple = np.split(place, np.cumsum([len(k) for k in self.grams[:2]]))

    def estimates(self, counts: np.ndarray, tokens: int, documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each token: the bucket of its context, and its maximum-likelihood estimates by triple, pair and word."""
        self.line_up()
        alone, both = counts[self.word].astype(np.float64), counts[self.pair].astype(np.float64)
        context = np.roll(alone, 1)
        context[self.first] = documents
        two = np.roll(both, 1)
        two[self.first] = 0
        three = np.zeros(len(both))
        three[self.later] = counts[self.triple]
        bucket = np.where(two > 0, _PAIRS + _bucket(two), _bucket(context))
        return bucket, np.stack([three / np.maximum(two, 1), both / np.maximum(context, 1), alone / max(tokens, 1)])


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket for each power of two of its count."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def mixture_weights(codes: np.ndarray, times: np.ndarray, unseen: float, rounds: int = 40) -> np.ndarray:
    """Weights of triple, pair, word and uniform estimates for each bucket, by expectation-maximisation.

    ``codes`` holds the bucket and the three estimates of held-out tokens as
    small numbers, ``times`` how often each combination occurs.
    """
    bucket, levels = codes >> 30, (codes >> 20 & 1023, codes >> 10 & 1023, codes & 1023)
    chance = np.stack([np.where(p > 0, 2.0 ** (-(p - 1) / _STEPS), 0) for p in levels] + [np.full(len(codes), unseen)], axis=1)
    possible = np.ones((2 * _PAIRS, 4))
    possible[:_PAIRS, 0] = 0  # two words never seen together have no followers
    possible[0, 1] = 0  # nor has a word never seen
    weights = possible / possible.sum(1, keepdims=True)
    for _ in range(rounds):
        share = weights[bucket] * chance
        share *= (times / share.sum(1))[:, None]
        total = np.stack([np.bincount(bucket, share[:, k], 2 * _PAIRS) for k in range(4)], axis=1)
        # One more token for each part keeps every possible weight above zero.
        total = (total + 1e-3) * possible
        weights = total / total.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", rounds: int = 3) -> DataFrame:
    """The log10 probability of every text under a model of the rows that ``train`` picks.

    Tokens are words (runs without ASCII white space, lower-cased in A-Z) and
    one end for each text.  A token's probability mixes its share among the
    followers of the two words before it, its share among the followers of the
    one before it, its share among all tokens, and an equal share for every
    known token and one unknown.  How much each counts depends on how often the
    two words before occur together or, if they never do, on how often the one
    before occurs: the weights are learned, for each power of two of that count,
    on a seventh of the training texts while their n-grams are left out of the
    counts.  Then all training texts are counted.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that training holds),
    ``train_tokens``, ``base_score`` (single words with one added to each count)
    and ``score``.  N-grams are counted by a 64-bit hash, in ``rounds`` that each take
    an equal share of the hashes: more rounds need less disk and read the texts more often.

    A null or empty text is one end.  Repeated rows and null keys are scored
    like any others.  Without training rows every token has probability one.
    """
    n_groups = groups_for(docs, text)
    n_small = n_groups // 5 + 1
    identity = F.coalesce(F.col(key).cast("string"), F.col(text))
    use = F.when(~F.coalesce(train, F.lit(False)), SCORED).when(
        F.pmod(F.xxhash64(identity, F.lit("held out")), F.lit(HELD_OUT_SHARE)) == 0, HELD_OUT
    ).otherwise(COUNTED)
    # Group numbers of one use lie together.
    group = F.when(F.col("_use") == COUNTED, group_of(n_groups, key, text)).otherwise(
        n_groups + group_of(n_small, key, text) + F.when(F.col("_use") == HELD_OUT, n_small).otherwise(0)
    )
    grouped = docs.select(key, text, use.alias("_use")).select(key, text, group.alias("_grp"))
    held_from = n_groups + n_small

    def asking(owners: range):
        def ask(table: pa.Table) -> pa.Table:
            group = table["_grp"][0].as_py()
            return _Tokens(one_array(table[text])).question(group, n_groups, owners, group < n_groups or group >= held_from)

        return ask

    def add(key_: np.ndarray, asked: np.ndarray, group: np.ndarray) -> np.ndarray:
        out = np.empty(len(key_), _COUNTS)
        out["all"] = np.bincount(key_, asked["count"])[key_]
        out["kept"] = np.where(group >= held_from, np.bincount(key_, asked["count"] * (group < n_groups))[key_], 0)
        return out

    def tally(key_: np.ndarray, asked: np.ndarray, group: np.ndarray) -> list[int]:
        """Tokens of all training texts, distinct ones, and tokens of the counted texts."""
        word = np.bincount(key_, asked["count"] * asked["word"].astype(np.int64))
        kept = np.bincount(key_, asked["count"] * asked["word"].astype(np.int64) * (group < n_groups))
        return [int(word.sum()), int((word > 0).sum()), int(kept.sum())]

    # Each round counts the n-grams of some buckets, and its shuffle is freed before the next.
    cuts = sorted({n_groups * k // rounds for k in range(rounds + 1)})
    answers = reduce(DataFrame.union, [
        written(answered(grouped.groupBy("_grp").applyInArrow(asking(range(a, b)), QUESTION), _ASK, add, tally), "ngram-counts")
        for a, b in zip(cuts[:-1], cuts[1:])
    ])
    totals = answers.where("tally is not null").agg(*(F.coalesce(F.sum(F.col("tally")[k]), F.lit(0)) for k in range(3))).first()
    tokens, distinct, kept_tokens = totals
    sizes = {r[0]: r[1] for r in grouped.groupBy(
        F.when(F.col("_grp") < n_groups, COUNTED).when(F.col("_grp") >= held_from, HELD_OUT).otherwise(SCORED)
    ).count().collect()}
    counted, held = sizes.get(COUNTED, 0), sizes.get(HELD_OUT, 0)
    unseen = 1 / (distinct + 1)

    def estimate(table: pa.Table, found: pa.Table) -> pa.Table:
        own = _Tokens(one_array(table[text]))
        code, chances = own.estimates(lined_up(found, _COUNTS)["kept"], kept_tokens, counted)
        for chance in chances:
            level = np.where(chance > 0, np.round(-_STEPS * np.log2(np.maximum(chance, 2.0**-250))) + 1, 0)
            code = code << 10 | level.astype(np.int64)
        codes, times = np.unique(code, return_counts=True)
        return pa.table({"code": pa.array(codes), "times": pa.array(times)})

    held_out = grouped.where(F.col("_grp") >= held_from).groupBy("_grp").cogroup(answers.where(F.col("grp") >= held_from).groupBy("grp"))
    # The codes are few: each stands for three rounded probabilities and a power of two.
    codes = held_out.applyInArrow(estimate, "code long, times long").groupBy("code").agg(F.sum("times")).toArrow()
    weights = mixture_weights(*(c.to_numpy() for c in codes.columns), unseen)
    if not tokens:
        weights[:] = 0, 0, 0, 1

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        own, counts = _Tokens(one_array(table[text])), lined_up(found, _COUNTS)["all"]
        bucket, chances = own.estimates(counts, tokens, counted + held)
        share = weights[bucket].T
        model = np.log10((share[:3] * chances).sum(0) + share[3] * unseen)
        seen = counts[own.word].astype(np.float64)
        base = np.log10((seen + 1) / (tokens + distinct + 1))
        return pa.table({
            key: table[key],
            "n_tokens": pa.array(np.diff(own.bounds)),
            "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), own.first)),
            "train_tokens": pa.array(np.full(len(table), tokens, np.int64)),
            "base_score": pa.array(np.add.reduceat(base, own.first)),
            "score": pa.array(np.add.reduceat(model, own.first)),
        })

    kind = docs.schema[key].dataType.simpleString()
    return grouped.groupBy("_grp").cogroup(answers.groupBy("grp")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
