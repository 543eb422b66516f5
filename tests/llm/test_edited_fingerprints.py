"""Edited texts and their neighbours, against plain Python. All texts are made up."""

from __future__ import annotations

from hashlib import sha256

from strata.llm import fingerprints


def test_each_text_is_edited_with_the_next(spark, tmp_path):
    rows = [(7, "seventh text, é and more of it"), (None, "no id"), (3, None), (5, "fifth " * 40), (9, ""), (11, "short")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    assert found.keys() == {i for i, _ in rows}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        own, changed, after = (fingerprints.digests([t.encode()]) for t in (text, edited, following))
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint, found[i].edited_fingerprint) == (own[0].tobytes().hex(), changed[0].tobytes().hex())
        assert (found[i].near_edited, found[i].near_next) == (fingerprints.likeness(own, changed)[0], fingerprints.likeness(own, after)[0])


def test_an_empty_table_has_no_fingerprints(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprints.edited_fingerprints(spark, str(tmp_path)).count() == 0
