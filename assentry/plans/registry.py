"""Registry of plans by name. Every public function defined in a plan module is registered."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from assentry.plans import consent, feed, steps, streams, tables, traffic, visitors

Plan = Callable[[SparkSession, str], DataFrame]


def _discover_plans(*modules: ModuleType) -> dict[str, Plan]:
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if getattr(plan, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


# Reports compute a result. The other plans run a job and return its output table.
REPORTS = _discover_plans(steps, feed, traffic, consent, visitors)
PLANS = _discover_plans(tables) | REPORTS | _discover_plans(streams)
