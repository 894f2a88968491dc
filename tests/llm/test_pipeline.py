"""Each stage of the corpus pipeline on made-up documents with a known outcome."""

import os
import random


import corpus_pipeline as pipeline

random_ = random.Random(11)
WORDS = ["".join(random_.choice("bdklmnprst") + random_.choice("aeiou") for _ in range(random_.randrange(2, 5))) for _ in range(900)]


def prose(n):
    return " ".join(random_.choice(WORDS) for _ in range(n))


COLUMNS = "n_dropped string, doc_id long, text string, n_chars long, kept int, n_lines int"


def documents(spark, texts):
    return spark.createDataFrame([("x", id_, text, len(text or ""), 7, 8) for id_, text in texts.items()], COLUMNS)


def outcome(docs, result):
    """Texts by id, after a check that all else is as before."""
    assert result.columns == docs.columns
    rows = result.collect()
    assert all((r["n_dropped"], r["kept"], r["n_lines"], r["n_chars"]) == ("x", 7, 8, len(r["text"] or "")) for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_shared_lines(spark):
    line = "All of these made-up pages hold this line."
    docs = documents(spark, {1: f"one\n{line}", 2: f"{line}\ntwo", 3: f"three\n{line}", 4: None, 5: ""})
    assert outcome(docs, pipeline.without_shared_lines(spark, docs, "")) == {1: "one", 2: "two", 3: f"three\n{line}", 4: "", 5: ""}


def test_near_duplicates(spark):
    text = prose(400)
    docs = documents(spark, {1: text, 2: text, 3: text.replace(text.split()[200], "other", 1), 4: prose(400), 5: prose(30)})
    assert set(outcome(docs, pipeline.without_near_duplicates(spark, docs, ""))) == {1, 4, 5}


def test_repeated_passages_leave_whole_characters(spark):
    passage = prose(40)
    shares_bytes = "渭" + passage + "家"  # the first and last character share bytes with those of the text before
    texts = {1: "測" + passage + "宷", 2: "start 渭" + passage + "家 end", 3: f"a�b {passage} c�", 4: None, 5: shares_bytes + " last"}
    found = outcome(docs := documents(spark, texts), pipeline.without_repeated_passages(spark, docs, ""))
    assert found[1] == texts[1] and found[4] == ""
    assert found[3].replace(" ", "") == "a�bc�"
    assert found[2].startswith("start ") and found[2].endswith(" end") and passage not in found[2]
    for id_, text in found.items():
        assert set(text) <= set(texts[id_] or "")


def test_toxic_documents(spark, scratch):
    texts = {k: prose(40) + (" grobian scum " if k % 4 == 0 else " ") + prose(20) for k in range(400)} | {400: None, 401: ""}
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(k, 1, int(k % 4 == 0)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert set(outcome(docs, pipeline.without_toxic_documents(spark, docs, scratch))) == {k for k in texts if k % 4 or k == 400}


def test_packing_places_every_document(spark):
    docs = documents(spark, {1: prose(3000), 2: None, 3: prose(20)})
    rows = pipeline.packed(spark, docs, "").collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3} and max(r["length"] for r in rows) == 2048


def test_stages_follow_each_other():
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "line dedup", "near-duplicates", "suffix dedup", "packing"]
    assert all(stage.__doc__ for _, stage in pipeline.STAGES)
