import calendar

import numpy as np
import pytest

from reelmatch.plans.evaluation import model_gap_intervals
from reelmatch.plans.inputs_sql import IS_VALID_RATING
from tests.odd_tables import EPOCH
from tests.support import rows_of, write_tables


def year_start_timestamp(year):
    return calendar.timegm((year, 1, 1, 0, 0, 0))


@pytest.mark.parametrize("n_users", [30, 400])
def test_confidence_intervals_match_reference_bootstrap(spark, tmp_path, n_users):
    rng = np.random.default_rng(n_users)
    errors = [
        rng.normal(0, rng.uniform(0.3, 1.2, 2), (rng.integers(1, 20), 2))
        for _ in range(n_users)
    ]
    log_rows = [
        (model, user, item, 3.0, 3.0 + error)
        for user, user_errors in enumerate(errors)
        for item, model_errors in enumerate(user_errors)
        for model, error in zip(("B", "a"), model_errors)
    ]
    log_rows += [("B", -1, 0, 3.0, 1.0), ("c", -1, 0, 4.0, 3.5), ("d", -2, 0, 4.0, 3.5)]
    data_dir = write_tables(
        tmp_path,
        score_log=[(row_id, *row, EPOCH) for row_id, row in enumerate(log_rows)] * 2,
    )
    multi_user_row, single_user_row = rows_of(model_gap_intervals(spark, data_dir))
    assert single_user_row == ("B", "c", 1, 1, 1.5, None, None)

    sums = np.array(
        [[len(user_errors), *(user_errors**2).sum(axis=0)] for user_errors in errors]
    )
    n, sse_a, sse_b = np.vstack(
        [
            sums.sum(axis=0),
            rng.multinomial(n_users, [1 / n_users] * n_users, 20_000) @ sums,
        ]
    ).T
    observed_diff, *bootstrap_diffs = np.sqrt(sse_a / n) - np.sqrt(sse_b / n)
    lower, upper = np.percentile(bootstrap_diffs, [2.5, 97.5])
    assert multi_user_row[:5] == ("B", "a", n[0], n_users, pytest.approx(observed_diff))
    assert multi_user_row[5:] == pytest.approx(
        (lower, upper), abs=0.1 * (upper - lower)
    )
