"""The feature table on disk and the quarantine list."""

import math
import os
import tempfile

import pytest

from strideflow.plans import catalog


def test_skipped_files_are_written_and_read_back(spark, sf001):
    got = catalog.skipped_files(spark, sf001).collect()
    assert {r["reason"] for r in got} <= {"absent", "malformed"} and len(got) == 2
