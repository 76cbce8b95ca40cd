import re
from itertools import combinations

import numpy as np
import pytest

from stationmart.models import anomalies
from stationmart.schemas import DOUBLE, LONG, schema
from tests.support import (
    collect_column,
    make_dataframe,
    make_observations,
    make_report,
    create_isolated_session,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size, no matter how often they run.
MAX_COMPILED_METHOD_BYTES = 8000


def test_scoring_codegen_stays_within_jit_method_size_limit(spark):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    scored_df = anomalies.score_reports(
        make_observations(session, [make_report(1, 8, 1.0)])
    )
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        scored_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        <= MAX_COMPILED_METHOD_BYTES
    )


def test_mahalanobis_distance_uses_only_non_null_measures(spark):
    rng = np.random.default_rng(0)
    measures = list(anomalies.PRIOR_STDDEVS)
    rows, expected = [], []
    for row_id in range(2 ** len(measures)):
        corr_matrix, z_scores = np.corrcoef(
            rng.normal(size=(len(measures), 30))
        ), rng.normal(size=len(measures))
        present = [i for i in range(len(measures)) if row_id >> i & 1]
        row = {
            name: z_scores[i] if i in present else None
            for i, name in enumerate(measures)
        }
        row |= {
            f"corr_{a}_{b}": corr_matrix[i, j]
            for (i, a), (j, b) in combinations(enumerate(measures), 2)
        }
        rows.append(row | {"row_id": row_id})
        expected.append(
            z_scores[present]
            @ np.linalg.solve(corr_matrix[np.ix_(present, present)], z_scores[present])
        )

    df = make_dataframe(spark, rows, schema(row_id=LONG, **dict.fromkeys(row, DOUBLE)))
    assert collect_column(
        df.withColumn("distance", anomalies._squared_mahalanobis()), "distance"
    ) == pytest.approx(expected)
