"""Job registry that maps names to the public functions of the job modules."""

import inspect

from tagtally.models import jobs as models
from tagtally.plans import (
    checks,
    database,
    estimates,
    exports,
    history,
    layouts,
    loads,
    merges,
    monitoring,
    previews,
    repairs,
    run,
    sport,
    stages,
)
from tagtally.streaming import jobs as streams

_MODULES = (
    run,
    merges,
    previews,
    stages,
    checks,
    repairs,
    history,
    sport,
    database,
    loads,
    layouts,
    exports,
    estimates,
    monitoring,
    streams,
    models,
)

JOBS = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
