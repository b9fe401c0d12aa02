"""Plan checks: the classifier's training and scoring plans evaluate no Python, use no
window over the corpus, prune columns at the scan and push the label filter into it."""

from __future__ import annotations

from reviewlens.functions.text import STOPWORDS_A, register_clean_text
from reviewlens.operators import naive_bayes as nb
from reviewlens.plans.reviews import review_docs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_and_scoring_plans(spark, sf001):
    train = review_docs(spark, sf001, "train", "B", keep=())
    model = nb.train(train, nb.PRESET_B, (0, 4))
    scored = model.scorer().predict(review_docs(spark, sf001, "test", "B"), ["review_id"])
    for plan in (executed(model.word_counts), executed(scored)):
        assert not any(node in plan for node in PYTHON_NODES)
        assert "Window" not in plan
    plan = executed(scored)
    assert "PushedFilters: [In(label, [0,4])]" in plan
    assert "ReadSchema: struct<review_id:string,label:bigint,text:string>" in plan


def test_sql_tokenizer_uses_a_hash_set(spark):
    name = register_clean_text(spark, STOPWORDS_A, "clean_text_plan")
    df = spark.createDataFrame([("a b",)], "text string").selectExpr(f"{name}(text) AS w")
    assert "INSET" in executed(df)
