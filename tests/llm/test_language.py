import random

from souqflow.llm.language import identify, learn_profiles

# Languages made up for the test: each draws its syllables from its own list.
SYLLABLES = {"aa": "ba ke lo mi nu", "bb": "sch ung ei ver ü", "cc": "ção nh ra es lo"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(20, 200)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "123 ²½ !?", "cc"), (903, text(rng, "aa", 9), None), (904, text(rng, "bb", 40000), "bb")]
    schema = "doc_id long, text string, lang string"
    profiles = learn_profiles(spark.createDataFrame(rows[:60] + odd, schema))
    assert profiles.groupBy("lang").count().filter("count <= 300").count() == 3
    docs = spark.createDataFrame([(*r, 7) for r in rows[60:] + odd + rows[60:61]], schema + ", score int")
    found = identify(docs, profiles).collect()
    assert len(found) == 66
    for r in found:
        assert 0 <= r.score <= 1
        if r.doc_id < 900:
            assert r.lang_pred == r.lang
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 900} == {900: "und", 901: "und", 902: "und", 903: "aa", 904: "bb"}


def test_nothing_learned_or_nothing_to_do(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify(none, learn_profiles(none)).count() == 0
    assert identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), learn_profiles(none)).first().lang_pred == "und"
