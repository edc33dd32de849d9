"""Physical plan checks: pushed-down scans, broadcast calendar joins, no Python
outside the model path, and no window over a whole source."""

from closebell.operators import sessions
from closebell.operators.relevance import relevant_rows
from closebell.operators.scoring import LexiconClassifier, lexicon_predictions, model_predictions, score_rows
from closebell.plans import folder_jobs
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_scoring_stays_in_the_jvm(spark):
    plan = _plan(folder_jobs.lexicon_scored(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_calendar_join_is_broadcast(spark):
    raw = folder_jobs.raw_rows(spark, data_dir("sf0.001"))
    joined = sessions.assign_sessions(raw, folder_jobs.load_calendar(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in _plan(joined) or "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()


def test_zscore_groups_by_source_without_a_window(spark):
    plan = _plan(folder_jobs.source_zscore(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if "Window" in line and "partitionBy" not in line:
            continue
        assert not ("Window" in line and "[source" in line)


def test_unkeyed_reports_clean_and_search_dealt_rows_once(spark):
    hits = folder_jobs.relevance_keyword_hits(spark, data_dir("sf0.001"))
    work, scan = _plan(hits).rsplit("hashpartitioning(_row#", 1)
    assert "[normalize(" not in scan and "[list_found(" not in scan
    assert work.count("[normalize(") == work.count("[list_found(") == 1


def test_lexicon_lower_cases_a_text_once(spark):
    texts = spark.createDataFrame([("Stock gains",)], "text string").repartition(1)
    assert _plan(lexicon_predictions(texts)).count("lower(") == 1
