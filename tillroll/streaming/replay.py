"""Replay historical data through a streaming job to simulate a live run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, pmod

from tillroll import files
from tillroll.scratch import temporary_scratch_folder
from tillroll.streaming.job import StreamJob


def replay(job: StreamJob, history: DataFrame, num_deliveries: int = 2) -> DataFrame:
    """Split `history` into deliveries, run the job on each, and return the final result.

    The job stops after each delivery and restarts from its checkpoint for the next.
    """
    spark = job.spark
    with temporary_scratch_folder(spark) as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        inbox = f"{temp_dir}/inbox"
        _split_into_deliveries(
            history, staging_dir, num_deliveries, as_text=job.source == "receipt_text"
        )
        files.make_folder(spark, inbox)
        for name in files.list_child_names(spark, staging_dir):
            if name.startswith("delivery="):
                files.move(spark, f"{staging_dir}/{name}", f"{inbox}/{name}")
                job.catch_up(
                    inbox, state_partitions=spark.sparkContext.defaultParallelism
                )
    return job.read()


def _split_into_deliveries(
    history: DataFrame, output_dir: str, num_deliveries: int, as_text: bool
) -> None:
    """Write one partition per delivery, assigning text lines by file and messages round-robin."""
    split_key = F.hash("file_name") if as_text else monotonically_increasing_id()
    assigned = history.withColumn("delivery", pmod(split_key, num_deliveries))
    if as_text:
        lines = assigned.select("delivery", "file_name", "raw_line")
        lines.write.partitionBy("delivery", "file_name").text(output_dir)
    else:
        assigned.write.partitionBy("delivery").parquet(output_dir)
