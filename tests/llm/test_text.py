"""The text operators on small rows built here, against plain versions of the same rules."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from galley.llm import interpolation, mixing, packing, quality, rollups, sharding, simhash, substrings

SCHEMA = "doc_id long, text string, source string, lang string, n_words string, `shard` string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = write(45), write(400)
    texts = [write(rng.randint(1, 120)) for _ in range(25)]
    texts += [f"{write(9)}\n{passage}\t {write(12)}" for _ in range(6)]
    texts += [base, base, base.replace(" ", "\n", 3), base + " End", passage + " " + passage, write(9000)]
    texts += [None, "", " \n ", "One", "one", "a b c", "x " * 70, "    same words"]
    rows = [(i, t, "hot" if i % 3 else None, "en", "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, passage, "rare", None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_repeats_are_cut_like_a_search_of_all_windows(unique):
    seen, want = set(), {}
    for row in sorted(unique.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(row.text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if (window := tuple(words[i:i + 20])) in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[row.doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = substrings.remove_repeats(unique).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found} == want
    assert sum(w[1] for w in want.values()) > 500


def test_repeats_keep_odd_rows(docs):
    found = substrings.remove_repeats(docs)
    assert found.count() == docs.count() and found.columns[:4] == ["doc_id", "text", "source", "lang"]
    assert found.where("text is null").count() == docs.where("text is null").count()
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_a_comparison_of_all_pairs(unique):
    prints = {r.doc_id: _fingerprint(r.text) for r in unique.collect()}
    group = {k: k for k in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(unique).collect()}
    assert found == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    kept = simhash.drop_near_copies(unique)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_near_copies_keep_one_of_repeated_rows(docs):
    assert simhash.simhash_groups(docs).count() == docs.count()
    kept = [r.doc_id for r in simhash.drop_near_copies(docs).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_close_fingerprints_meet_at_an_anchor():
    rng = np.random.default_rng(5)
    for _ in range(300):
        one = rng.integers(0, 1 << 64, dtype=np.uint64)
        flips = rng.choice(64, rng.integers(0, 5), replace=False)
        other = one ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))
        cells = [set(simhash.postings(np.array([x]))[0].tolist()) for x in (one, other)]
        assert cells[0] & cells[1]


def test_packed_ids_are_the_documents_in_full_sequences(docs, tokenizer):
    from tokenizers import Tokenizer

    # Words made up to try the tokenizer's corners: contractions, other scripts, its own marks.
    odd = docs.sparkSession.createDataFrame(
        [(900, "İstanbul ΟΔΟΣ's don't éa <|endoftext|> x<|endoftext|>y ½word² a_b_ 12,5 '' ...! ok's'")], "doc_id long, text string"
    )
    some = docs.select("doc_id", "text").union(odd)
    pieces = packing.pack_documents(some, tokenizer, capacity=256).toPandas()
    encode = Tokenizer.from_file(tokenizer).encode
    want = Counter(np.array([*encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in some.collect())
    starts = pieces.piece == 0
    assert starts.sum() == some.count() and (pieces.start == pieces.piece * 256).all()
    one_row_each = pieces[~pieces.duplicated(["doc_id", "piece"], keep=False) & pieces.doc_id.notna()]
    joined = one_row_each.sort_values(["doc_id", "piece"]).groupby("doc_id").token_ids.apply(b"".join)
    assert all(ids in want for ids in joined)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    used = pieces.groupby("sequence_id").length.sum()
    assert used.max() <= 256 and len(used) <= math.ceil(used.sum() / 256) * 1.05 + 1
    assert packing.pack_documents(some.limit(0), tokenizer).count() == 0


def test_mixed_sources_reach_their_shares(spark):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "repeat('word ', 10) as text", "if(id % 10 < 7, 'large', 'small') as source", "1 as copy"
    )
    mixed = mixing.mix_sources(docs, {"large": 1, "small": 3, "absent": 5}, epochs=2.0)
    copies = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert copies["large"] == pytest.approx(40_000 * 1 / 4, rel=0.05) and copies["small"] == pytest.approx(40_000 * 3 / 4, rel=0.05)
    times = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert times[5] / 6000 == pytest.approx(math.exp(-5) * 5**5 / 120, abs=0.02)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, {"large": 1, "small": 3, "absent": 5}, epochs=2.0).collect())


def test_mixing_takes_odd_rows(docs):
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(docs, {"hot": 1}).where("source is null or source <> 'hot'").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.mix_sources(docs, {}).count() == 0


def test_rows_of_one_id_spread_over_all_partitions_of_a_mix(spark, tmp_path):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "'same words' as text", "'s' as source", "'x' as copy")
    docs.repartition(4).write.parquet(str(tmp_path / "docs"))
    mixed = mixing.mix_sources(spark.read.parquet(str(tmp_path / "docs")), epochs=3.0)
    mixed.write.parquet(str(tmp_path / "mixed"))  # no name occurs twice
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = [r["count"] for r in mixed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(parts) == 8 and max(parts) < 1.2 * min(parts)


def test_shards_have_gapless_slots_and_grow_by_their_own_rows(docs):
    placed = sharding.shuffle_into_shards(docs, 4, bucket_bytes=20_000)
    rows = placed.withColumn("more", sharding.shard_of(F.col("doc_id"), 5)).toPandas()
    assert len(rows) == docs.count() and "source" in rows
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert ((rows.more == rows["shard"]) | (rows.more == 4)).all()
    many = docs.sparkSession.range(8_000).select(sharding.shard_of(F.col("id"), 8).alias("s")).groupBy("s").count()
    assert all(r["count"] == pytest.approx(1000, rel=0.15) for r in many.collect())
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = [(i, (" | " if i % 3 == 0 else " ").join(word() for _ in range(rng.randint(8, 60))), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows] + [(None, None, None, None), (1000, "", None, None)], "doc_id long, text string, good int, score double")
    weights = quality.train(docs, docs.where("doc_id % 4 <> 2").select("doc_id", "good"), "good")
    scored = quality.score(docs, weights).toPandas()
    held = scored[scored.doc_id % 4 == 2].dropna(subset=["good"])
    assert ((held.score >= 0.7) == (held.good == 1)).mean() > 0.97
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()
    assert (quality.train(docs, docs.limit(0), "good") == 0).all()


def test_model_scores_beat_single_words_on_held_out_texts(docs, spark):
    rng = random.Random(2)
    follow = {f"w{i}": [f"w{rng.randrange(40)}" for _ in range(3)] for i in range(40)}

    def walk() -> str:
        word = "w0"
        return " ".join([word := rng.choice(follow[word]) for _ in range(60)])

    made = spark.createDataFrame([(i, walk()) for i in range(300)] + [(900, None), (901, ""), (None, "W0 new")], "doc_id long, text string")
    found = interpolation.score_texts(made, F.col("doc_id") % 5 != 0).toPandas().set_index("doc_id")
    train = Counter()
    for row in made.where("doc_id % 5 <> 0").collect():
        train.update([*WORD.findall((row.text or "").lower()), None])
    total = sum(train.values())
    for row in made.where("doc_id is not null").collect():
        tokens = [*WORD.findall((row.text or "").lower()), None]
        got = found.loc[row.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(t in train for t in tokens), total)
        assert got.base_score == pytest.approx(sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in tokens))
    held = found[found.index % 5 == 0]
    assert held.score.sum() > held.base_score.sum() * 0.6
    alone = interpolation.score_texts(docs, F.lit(False)).toPandas()
    assert len(alone) == docs.count() and (alone.score == 0).all()


def test_token_totals_count_a_batch_once(spark, docs, tokenizer, tmp_path):
    counts = rollups.count_tokens(docs, tokenizer).withColumn("tokenizer", F.lit("v1"))
    totals, none = rollups.TokenTotals(spark, str(tmp_path)), F.lit(None).cast("long")
    assert totals.totals().count() == 0
    for _ in range(2):
        totals.commit("first", counts.withColumns({"tokens_before": none, "tokens_after": F.col("tokens")}))
    everything = counts.agg(F.count("*"), F.sum("tokens")).first()
    assert tuple(totals.totals().agg(F.sum("documents"), F.sum("tokens")).first()) == tuple(everything)
    totals.commit("revised", counts.where("source = 'hot'").withColumns({"tokens_before": F.col("tokens"), "tokens_after": F.col("tokens") + 1}))
    hot = counts.where("source = 'hot'").count()
    assert tuple(totals.totals().agg(F.sum("documents"), F.sum("tokens")).first()) == (everything[0], everything[1] + hot)
    totals.commit("gone", counts.where("source is null").withColumns({"tokens_before": F.col("tokens"), "tokens_after": none}))
    assert totals.totals().where("source is null").count() == 0


def test_crc_of_ids_reads_little_endian_numbers(spark):
    ids = np.array([5, 70000, 0], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "b binary").select(F.crc32("b")).first()[0] == zlib.crc32(ids)


def test_model_scores_use_both_words_before(spark):
    rng = random.Random(3)

    def sums() -> str:
        numbers = [rng.randrange(5), rng.randrange(5)]
        while len(numbers) < 60:
            numbers.append((numbers[-1] + numbers[-2]) % 5)  # one number alone doesn't tell the next
        return " ".join(map(str, numbers))

    made = spark.createDataFrame([(i, sums()) for i in range(400)], "doc_id long, text string")
    held = interpolation.score_texts(made, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").toPandas()
    assert held.score.sum() > held.base_score.sum() * 0.25


def test_ids_are_the_tokenizers_for_any_letters_and_marks(tokenizer):
    rng = random.Random(4)
    scripts = ["abcXYZ", "éàüßÖñçÉİıŁøœŒ", "абвЯё", "αβΩς", "漢字仮名", "한국", "אבג", "عربي", "हिन्दी", "\u0301\u0307", "ﬁŉǅ", ".,;:!?'-)(*_", "019", "  \n\t"]
    texts = ["KEDİ.", "İ", "İ. İ x"] + [
        "".join(rng.choices("".join(rng.sample(scripts, rng.randint(1, 4))), k=rng.randint(1, 30))) for _ in range(20_000)
    ]
    with open(tokenizer, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    ids, starts = encoder.ids(pa.array(texts, pa.large_string()))
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == [[*e.ids, 0] for e in want]
