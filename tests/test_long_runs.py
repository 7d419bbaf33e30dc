"""The long polynomial job resumes from its written steps and ends where an unbroken run ends."""

from __future__ import annotations

import numpy as np

from hyperplane.plans import logistic as L
from hyperplane.plans import training_jobs as T
from hyperplane.sources import points


def test_polynomial_job_resumes_to_the_same_coefficients(spark, small_dir, tmp_path):
    folder = str(tmp_path / "poly")
    rows = points.point_rows(spark, f"{small_dir}/point_lines.parquet")
    # Interrupt a run after step 7, then let the job finish it from the written steps.
    assert L.fit_resumable(rows, f"{folder}/steps", 0.6, 12, power=4, stop_after=7, flush_every=5) is None
    resumed = T.polynomial_logistic_job(spark, small_dir, power=4, iterations=12, flush_every=5, folder=folder)
    unbroken = L.fit_logistic(rows, 0.6, 12, power=4).theta[0]
    got = [r["coefficient"] for r in resumed.orderBy("term").collect()]
    np.testing.assert_allclose(got, unbroken, rtol=1e-12, atol=1e-14)
    steps = spark.read.parquet(f"{folder}/steps").select("step").collect()
    assert sorted(r["step"] for r in steps) == list(range(13))
    assert spark.read.parquet(f"{folder}/surface").count() == 2500
