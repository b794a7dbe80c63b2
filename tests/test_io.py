import datetime as dt
import os
import uuid

import pytest

from tapline.operators.quality import ValidationError
from tapline.plans import staging
from tapline.sinks.tables import stage_replace

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_stage_keeps_previous_rows_on_empty_extract(spark, work):
    path = os.path.join(work, "stage")
    full = spark.createDataFrame([("Mug",)], "glass string")
    assert stage_replace(full, path).count() == 1
    assert stage_replace(full.limit(0), path).count() == 1
    assert stage_replace(full.limit(0), os.path.join(work, "never")).count() == 0


def test_strict_ingest_refuses_failing_lines(spark, data_root):
    with pytest.raises(ValidationError):
        staging.ingest_till_files(spark, os.path.join(data_root, "sf0.001"), strict=True)
