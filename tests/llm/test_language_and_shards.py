import os

from pyspark.sql import functions as F

from aerofare.llm.language import Profiles, held_out, identify, in_known_language, learn_profiles
from aerofare.llm.sharding import claim_slots, place


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    judged = identify(docs.where(held_out()), learn_profiles(docs.where(~held_out())))
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts_are_unknown(spark):
    learnt = spark.createDataFrame([(1, "the thing that", "en"), (2, "der die das", "de"), (3, None, "fr"), (4, "x", None)],
                                   "doc_id long, text string, lang string")
    profiles = learn_profiles(learnt)
    assert profiles.languages == ["de", "en"]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 _ ² !"), (4, "That thing"), (None, "DIE"), (5, "that " * 50_000)],
                                 "score long, text string")
    found = {r.text and r.text[:10]: (r.lang_pred, r.score) for r in identify(docs, profiles).collect()}
    assert [found[t] for t in (None, "", "12 _ ² !")] == [("und", 0.0)] * 3
    assert [found[t][0] for t in ("That thing", "DIE", "that that ")] == ["en", "de", "en"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert identify(docs.limit(0), profiles).count() == 0
    assert {r.doc_id for r in in_known_language(learnt).collect()} >= {1, 2}
    assert learn_profiles(learnt.limit(0)) .languages == [] and Profiles.of({}, 5).nearest(profiles.grams) == ("und", 0.0)


def test_slots_are_even_and_stable():
    names = [f"s{k}" for k in range(20)]
    before, after = claim_slots(names, 5003), claim_slots(names[:-1], 5003)
    counts = [before.count(k) for k in range(20)]
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.2 * 5003


def test_places(spark):
    docs = spark.createDataFrame([(k % 500, "x") for k in range(1000)] + [(None, "y")] * 200, "doc_id long, slot string")
    rows = place(docs, ["a", "b", "c"]).collect()
    assert len(rows) == 1200
    assert len({(r.doc_id, r.shard) for r in rows if r.doc_id is not None}) == 500
    assert {r.shard for r in rows if r.doc_id is None} == {"a", "b", "c"}
    assert place(docs.limit(0), ["a"]).count() == 0
