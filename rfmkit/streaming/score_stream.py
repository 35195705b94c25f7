"""Streaming scores: every batch rescores the accounts, every few batches refit the bands.

Built on the streaming summary: after each micro-batch has written its changed
accounts, the batch function scores the current summary and publishes the scores as the
next version of one table, so readers never see half a version and a replayed batch
changes nothing.

Scoring is one projection over the summary, a fit takes several passes over it, and the
bands move little from batch to batch. So only every REFIT_EVERY-th batch fits them anew
and saves them; the batches between score with the saved limits, values above the top
limit getting the top score. When the stream has caught up with its source, the last
scores are fitted on all that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmkit.operators.scoring import RfmModel, fit_known_metrics, with_scores
from rfmkit.operators.versions import PublishedTable
from rfmkit.operators.writeback import stored
from rfmkit.session import new_work_path, table_path
from rfmkit.streaming.summary_stream import current_summary, run_summary_stream

SCORED_COLUMNS = ["account_id", "last_date", "date_key", "num_tickets", "amount",
                  "r_score", "f_score", "m_score"]
REFIT_EVERY = 10


def saved_limits(spark: SparkSession, scores_root: str) -> PublishedTable:
    """The limits fitted so far, in the cut_points layout; a version is the batch it was fitted after."""
    return PublishedTable(spark, f"{scores_root}-limits")


def rescore(spark: SparkSession, updates_root: str, scores_root: str, batch_id: int,
            refit: bool = True) -> None:
    """Score the summary as of batch_id and publish the scores.

    Without ``refit`` the limits saved last are used, if there are any. A metric that no
    account had when they were fitted is scored NULL. Scores of batch b have version 2b, or
    2b + 1 if the limits were fitted on that very summary.
    """
    summary = current_summary(spark, updates_root, up_to_batch=batch_id)
    limits = saved_limits(spark, scores_root)
    refit = refit or not limits.versions()
    if refit:
        summary = stored(summary, "summary_to_fit")  # a fit reads it several times
        model = fit_known_metrics(summary)
        model.model_id = batch_id
        if model.limits:
            limits.publish(model.cut_points_frame(spark), version=batch_id)
    else:
        model = RfmModel.from_cut_points(limits.read())
    PublishedTable(spark, scores_root).publish(with_scores(summary, model, clamp=True), version=2 * batch_id + refit)


def latest_scores(spark: SparkSession, scores_root: str) -> DataFrame:
    """The scores published last."""
    return PublishedTable(spark, scores_root).read().select(*SCORED_COLUMNS)


def streaming_rfm_scores(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Scores kept current while tickets stream in; the final batch's scores.

    With the ``root`` of an earlier run the stream goes on where that run stopped.
    """
    root = root or new_work_path(spark, "score_stream")
    updates, scores = f"{root}/updates", f"{root}/scores"

    def _after(_batch: DataFrame, batch_id: int) -> None:
        rescore(spark, updates, scores, batch_id, refit=batch_id % REFIT_EVERY == 0)

    run_summary_stream(spark, table_path(base_dir, "tickets"), updates, f"{root}/checkpoint",
                       on_batch=_after)
    batch_id, fitted = divmod(PublishedTable(spark, scores).versions()[-1], 2)
    if not fitted:
        rescore(spark, updates, scores, batch_id)
    return latest_scores(spark, scores)
