"""Job discovery. A job is a public function taking ``(spark, source, ...)`` and returning a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "evaluation",
    "extracts",
    "giving",
    "inspection",
    "learning",
    "network",
    "outreach",
    "quality",
    "reporting",
    "scoring",
    "streaming",
    "updates",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by the module that defines them."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            jobs |= {
                job.__name__: job for job in members if _is_job(job, module_info.name)
            }
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    return (
        not member.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
