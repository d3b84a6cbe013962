"""Every text operator and pipeline stage on odd tables, made up for the test: empty, null, repeated, clashing names."""

import pytest

import corpus_pipeline
from stagelens.llm import exact_dedup, licence_scan, simhash, source_mix, toxicity
from stagelens.llm.language_id import language_of, learn_languages
from stagelens.llm.personal_data import learn_spans, spans_of

# Names that the operators use for columns of their own.
CLASHING = (
    "_id _found _taken _hash _dropped _label _slot _hot _rest label found ids row size n_tokens text_sha256 keep_id score "
    "fingerprint component_id content salt number block place shard copies kept licence lines whole digest draw gram"
).split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
PROSE = "the quick brown fox jumps over the lazy dog and then it sleeps in the warm sun until the evening"
TEXTS = {
    1: PROSE, 2: PROSE, 3: PROSE.replace(" ", "  "), 4: PROSE.replace("evening", "morning"), 5: None, 6: "", 7: " \t\n",
    8: "der schnelle braune fuchs springt über den faulen hund und schläft dann bis zum abend in der sonne",
    9: "word " * 200_000, 10: "x", 11: "1 2 3", None: PROSE + " without an id",
}


def documents(spark, texts):
    rows = [
        (i, text, None if i in (2, 5) else "de" if i == 8 else "en", None if i == 3 else f"s{(i or 0) % 3}", len(text or ""))
        + tuple(f"{name}{i}" for name in CLASHING)
        for i, text in texts
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("texts", [[*TEXTS.items(), (1, PROSE)], [], [(1, None), (None, None)]], ids=["odd", "empty", "null"])
def test_operators_and_stages(spark, texts):
    docs = documents(spark, texts)
    ids = sorted(str(i) for i, _ in texts)

    def ids_of(found):
        return sorted(str(row.doc_id) for row in found.select("doc_id").collect())

    languages = spark.sparkContext.broadcast(learn_languages(docs))
    spans = spark.sparkContext.broadcast(learn_spans(docs))
    toxic = spark.sparkContext.broadcast(toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 label")))
    for found in (
        exact_dedup.mark_copies(docs),
        simhash.near_copy_groups(docs),
        licence_scan.scan_licences(docs),
        source_mix.words_taken(*source_mix.mix_sources(docs)),
        docs.select("doc_id", language_of(docs.text, languages), spans_of(docs.text, spans), toxicity.toxicity_of(docs.text, toxic)),
    ):
        assert ids_of(found) == ids

    whole = {tuple(row) for row in docs.drop("text", "n_chars", "lang").collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, "").checkpoint()
        assert kept.columns == docs.columns, name
        assert {tuple(row) for row in kept.drop("text", "n_chars", "lang").collect()} <= whole, name
    if len(texts) > 2:
        assert "8" in ids_of(kept)
