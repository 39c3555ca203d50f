"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from siftmill.plans.churn import assessment, monitoring, preparation, serving, training
from siftmill.plans.retrieval import (
    answering,
    corpus,
    encoder_training,
    evaluation,
    indexing,
    live_search,
    reranker_training,
    search,
)
from siftmill.plans.service import reports
from siftmill.streaming import churn, objectives, retrieval, service

JobRegistry = dict[str, Callable[..., DataFrame]]

INDEXING_MODULES = (corpus, indexing, encoder_training, reranker_training)
RETRIEVAL_MODULES = (
    *INDEXING_MODULES,
    search,
    live_search,
    answering,
    evaluation,
    retrieval,
)
CHURN_MODULES = (preparation, training, assessment, serving, monitoring, churn)
SERVICE_MODULES = (reports, service, objectives)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    positional = [
        name
        for name, param in signature.parameters.items()
        if param.kind is not param.KEYWORD_ONLY
    ]
    is_public = not func.__name__.startswith("_")
    return (
        is_public
        and positional == ["spark", "data"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Collect the public ``(spark, data) -> DataFrame`` functions defined in the given modules."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


JOBS = discover_jobs(*RETRIEVAL_MODULES, *CHURN_MODULES, *SERVICE_MODULES)
