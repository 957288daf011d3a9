import random
import zlib

import corpus_pipeline
from meterlake.llm import jobs, toxicity
from tests.llm.rows import documents
from tests.llm.test_toxicity import corpus

# Names that operators use for columns of their own.
CLASHING = ["label", "turn", "slot", "place", "file", "row", "part", "_kept", "doc", "from", "_file", "_row", "number", "block", "score"]


def folder(spark, path, texts, toxic, clashing):
    """A folder of made-up documents and their labels."""
    rng = random.Random(3)
    docs = documents(spark, texts, [rng.choice("abc") for _ in texts])
    for name in CLASHING if clashing else []:
        docs = docs.withColumn(name, docs["lang"])
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxicity_learns_from_labels_that_are_not_held_out(spark, scratch):
    texts, toxic = corpus(600, 2)
    found = [{r.doc_id: r for r in jobs.document_toxicity(spark, folder(spark, f"{scratch}/{name}", texts, labels, name == "b")).collect()}
             for name, labels in (("a", toxic), ("b", [1 - t if zlib.crc32(str(i).encode()) % 4 == 2 else t for i, t in enumerate(toxic)]))]
    assert found[0] == found[1]  # labels held out change nothing, nor do columns with clashing names
    for i, r in found[0].items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert r.predicted == (r.score >= toxicity.REJECT_FROM)
    assert sum(found[0][i].predicted == t for i, t in enumerate(toxic)) >= 590


def test_pipeline_runs_all_stages(spark, scratch):
    texts, toxic = corpus(300, 4)
    plain = [i for i, t in enumerate(toxic) if not t]
    long = " ".join(f"word{i}" for i in range(400))
    texts += [texts[plain[0]].upper(), texts[plain[1]], long, long + " end"]
    toxic += [0] * 4
    results = [corpus_pipeline.run(spark, folder(spark, f"{scratch}/{name}", texts, toxic, name == "b")).collect() for name in "ab"]
    assert results[0] == results[1]
    kept = [r.doc_id for r in results[0]]
    assert [r.place for r in results[0]] == list(range(len(kept))) and len(set(kept)) == len(kept)
    toxic_kept = [i for i in kept if toxic[i]]
    assert len(toxic_kept) <= 3 and len(kept) >= len(plain) - 5
    assert 300 in kept and plain[0] not in kept and 301 in kept and plain[1] not in kept  # of equal texts, the last
    assert 302 in kept and 303 not in kept  # of similar texts, the first
