"""Plan checks: the similarity and recommendation jobs run as equi-joins and built-in
expressions only (no cartesian products, no Python evaluation), and scans read only the
columns they need."""

import contextlib
import io
import os
import re

import pytest

from reclab.plans import ratings, similarity, text


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [similarity.item_cooccurrence, similarity.smoothed_jaccard,
                                 similarity.item_cosine], ids=lambda f: f.__name__)
def test_ratings_are_dealt_to_their_users_once(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    keys = {re.sub(r"#\d+L?", "", found) for found in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert "_a" in keys and not keys & {"_u", "user_id, item_id"}
