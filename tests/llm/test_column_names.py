"""Input columns may have any name, those that the operators use themselves included."""

from ledgerhouse.llm.language_id import fit_languages, predict_languages
from ledgerhouse.llm.mixing import mix_sources
from ledgerhouse.llm.simhash import drop_near_copies

NAMES = ("_id", "_hash", "_text_hash", "_uniform", "_source", "_steps", "_count", "_judged", "row", "count", "judged", "letters", "id", "text_hash", "uniform", "copy")


def test_clashing_names(spark):
    texts = ["der Hund und die Katze laufen", "the dog and the cat are running"]
    rows = [(i, f"{texts[i % 2]} {i}", ("de", "en")[i % 2], "web", *("kept",) * len(NAMES)) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES])
    results = [mix_sources(docs), drop_near_copies(docs), predict_languages(docs, fit_languages(docs))]
    for found in results:
        assert found.columns[:len(docs.columns)] == docs.columns
        kept = found.select(*NAMES).distinct().collect()
        assert [tuple(r) for r in kept] == [("kept",) * len(NAMES)]
