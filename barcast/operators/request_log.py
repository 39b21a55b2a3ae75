"""The whole log of analysis requests, answered in one run."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators import requests as req

#: What a request of each kind asks about; requests that agree in it ask the same question.
QUESTION_COLUMNS = {
    "describe": ["ticker_norm", "start", "end"],
    "forecast": ["ticker_norm", "start", "end", "horizon"],
    "invest": ["ticker_norm", "start", "end", "horizon", "amount"],
    "screen": ["band_low", "band_high", "horizon"],
}
#: The job that answers each kind, and the answer's main figure.
ANSWERS = {
    "describe": (req.describe_requests, "change_pct"),
    "forecast": (req.forecast_requests_drift, "change_pct"),
    "invest": (req.request_valuations, "return_pct"),
    "screen": (req.screen_requests_drift, "CASE WHEN rank = 1 THEN predicted_return END"),
}


def with_question_ids(validated: DataFrame) -> DataFrame:
    """Adds ``question_id`` to valid requests of a known kind: the smallest id of the requests that ask the same."""
    asked = [c for c in dict.fromkeys(sum(QUESTION_COLUMNS.values(), []))]

    def relevant(name: str) -> Column:
        kinds = [kind for kind, columns in QUESTION_COLUMNS.items() if name in columns]
        return F.when(F.col("kind").isin(*kinds), F.col(name))

    question = F.when(F.col("valid") & F.col("kind").isin(*QUESTION_COLUMNS), F.to_json(F.struct("kind", *(relevant(c).alias(c) for c in asked))))
    rows = validated.withColumn("question", question)
    first = rows.where("question is not null").groupBy("question").agg(F.min("request_id").alias("question_id"))
    return rows.join(first, "question", "left").drop("question")


def answer_request_log(requests: DataFrame, bars: DataFrame, folder: str) -> DataFrame:
    """``request_id, kind, outcome, reason, answer_rows, headline_pct`` for every request.

    Each distinct question is answered once.  ``folder`` gets the answers of each
    kind under its name, by the ``request_id`` of the first request that asked;
    ``requests``, which says whose answer every request shares (``question_id``);
    and ``rejected``, the invalid requests with their reason.
    """
    spark = requests.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    log = saved(with_question_ids(req.request_validation(requests, bars)), "requests")
    saved(log.where("not valid").select(*req.VALIDATION_COLUMNS), "rejected")
    questions = log.where("request_id = question_id")
    figures = None
    for kind, (answer, headline) in ANSWERS.items():
        answers = saved(answer(questions, bars).drop("ticker_norm"), kind)
        own = answers.groupBy(F.col("request_id").alias("question_id")).agg(F.count("*").alias("answer_rows"), F.max(F.expr(headline)).alias("headline_pct"))
        figures = own if figures is None else figures.union(own)
    outcome = F.when(~F.col("valid"), "rejected").when(F.col("answer_rows") > 0, "answered").otherwise("no_result")
    return log.join(figures, "question_id", "left").select(
        "request_id", "kind", outcome.alias("outcome"), "reason", F.coalesce("answer_rows", F.lit(0)).cast("long").alias("answer_rows"), "headline_pct"
    )


def _sql() -> str:
    jobs = {"describe": req.DESCRIBE_REQUESTS_SQL, "forecast": req.FORECAST_REQUESTS_DRIFT_SQL, "invest": req.REQUEST_VALUATIONS_SQL, "screen": req.SCREEN_REQUESTS_DRIFT_SQL}
    answers = " UNION ALL ".join(f"SELECT request_id, count(*) AS n, max({ANSWERS[kind][1]}) AS pct FROM ({sql}) GROUP BY request_id" for kind, sql in jobs.items())
    return (
        f"SELECT r.request_id, kind, CASE WHEN NOT valid THEN 'rejected' WHEN n > 0 THEN 'answered' ELSE 'no_result' END AS outcome, reason, "
        f"coalesce(n, 0) AS answer_rows, pct AS headline_pct FROM ({req.REQUEST_VALIDATION_SQL}) r LEFT JOIN ({answers}) a USING (request_id)"
    )


# Reference SQL (DuckDB): every request answered on its own.
ANSWER_REQUEST_LOG_SQL = _sql()
