"""The corpus queries give the same results when shuffle output is lost while they run."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from tests.support import assert_same_rows
from tiercast.llm import queries
from tiercast.runtime import run_concurrently

QUERIES = (
    queries.embedding_duplicates,
    queries.url_verdicts,
    queries.document_shards,
    queries.chat_transcripts,
    queries.token_round_trip,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.document_duplicates,
    queries.quality_scores,
    queries.benchmark_contamination,
)


def lose_shuffle_output(context, finished):
    """Make Spark forget all shuffle output, as if its executor were gone, whenever the jobs last hit have recovered."""
    status = context.statusTracker()
    outputs = context._jsc.sc().env().mapOutputTracker()
    hit = set()
    while not finished.wait(0.5):
        running = set(status.getActiveJobsIds())
        if running and running.isdisjoint(hit):
            outputs.removeOutputsOnExecutor(context.getConf().get("spark.executor.id"))
            hit |= running


def count_retried_stages(context, group):
    status = context.statusTracker()
    jobs = filter(None, map(status.getJobInfo, status.getJobIdsForGroup(group)))
    stages = filter(
        None,
        map(status.getStageInfo, {stage for job in jobs for stage in job.stageIds}),
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


def test_results_survive_repeated_loss_of_shuffle_output(
    spark, medium_tables, configure, record_property
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    context = spark.sparkContext
    finished = Event()
    retried = {}

    def run(query):
        context.setJobGroup(query.__name__, "recovery")
        result = query(spark, medium_tables).toArrow()
        retried[query.__name__] = count_retried_stages(context, query.__name__)
        return result

    undisturbed = run_concurrently(spark, run, QUERIES)
    with ThreadPoolExecutor(max_workers=1) as pool:
        losses = pool.submit(lose_shuffle_output, context, finished)
        try:
            recovered = run_concurrently(spark, run, QUERIES)
        finally:
            finished.set()
        losses.result()
    record_property("retried_stages", retried)
    assert sum(retried.values()) > 0
    for found, expected in zip(recovered, undisturbed, strict=True):
        assert_same_rows(found, expected)
