"""Report and model plans stay inside the JVM and never pair rows all
against all."""

import contextlib
import inspect
import io

import pytest

from churnwise.plans import models, reports


def _queries(module, skip=()):
    return sorted(
        (module.__name__, name)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and name not in skip
    )


QUERIES = _queries(reports) + _queries(models, skip={"models_for"})
MODULES = {reports.__name__: reports, models.__name__: models}
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("module, name", QUERIES)
def test_plan_has_no_all_pairs_join_or_python(spark, small_dir, module, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(MODULES[module], name)(spark, small_dir).explain(mode="formatted")
    plan = out.getvalue()
    assert plan.strip()
    assert [op for op in FORBIDDEN if op in plan] == []
