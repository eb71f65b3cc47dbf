from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from farehouse.llm import frames


@pytest.fixture
def unbroadcast(spark, monkeypatch) -> SparkSession:
    """A session with size-based broadcasts disabled, to exercise the large-corpus code paths."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
