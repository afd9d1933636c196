"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="zonecast-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return storage.join(
        shared_folder(spark), "zonecast", spark.sparkContext.applicationId
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused scratch path."""
    return storage.join(application_folder(spark), uuid.uuid4().hex)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame once and save it to a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
