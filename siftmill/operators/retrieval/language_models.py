"""Pluggable language model interface for query rewriting, answer generation and grading."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


class Completion(NamedTuple):
    """A model response and its token counts. Models that do not report token usage may return a plain string."""

    text: str
    prompt_tokens: int = 0
    generated_tokens: int = 0


# Called once per task to load a model or open a connection; the result is called once per prompt.
ModelLoader = Callable[[], Callable[[str], Completion | str]]

NOT_RECORDED_ERROR = "no recorded reply"
CALL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "prompt_tokens": pa.int32(),
        "generated_tokens": pa.int32(),
        "error": pa.string(),
    }
)


def _safe_call(model: Callable[[str], Completion | str], prompt: str) -> tuple:
    try:
        response = model(prompt)
        return (
            (response, 0, 0, None) if isinstance(response, str) else (*response, None)
        )
    except Exception as error:
        return None, None, None, str(error) or type(error).__name__


def call_model(
    load_model: ModelLoader, prompt: Column, calls_per_task: int = 1
) -> Column:
    """Send each prompt to a model and return a struct of (text, prompt_tokens, generated_tokens, error).

    A failed call sets ``error`` instead of failing the job. Each task makes up to ``calls_per_task``
    concurrent calls, which is useful for remote models.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call = partial(_safe_call, load_model())
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for prompts in batches:
                yield pa.array(
                    list(map_fn(lambda prompt: call(prompt.as_py()), prompts)),
                    CALL_RESULT_TYPE,
                )

    # Mark the UDF nondeterministic so that the optimizer never repeats a call to evaluate a filter.
    return F.arrow_udf(
        process_batches, from_arrow_type(CALL_RESULT_TYPE)
    ).asNondeterministic()(prompt)


def call_with_fallback_prompts(
    load_model: ModelLoader, prompts: Column, is_valid: Callable[[str], bool]
) -> Column:
    """Try each row's prompts in order until a response is valid. Return all responses, with null for failed calls."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()

        def iter_responses(row_prompts: list[str]) -> Iterator[str | None]:
            for prompt in row_prompts:
                yield (text := _safe_call(model, prompt)[0])
                if text is not None and is_valid(text):
                    return

        for batch in batches:
            yield pa.array(
                [
                    list(iter_responses(row_prompts))
                    for row_prompts in batch.to_pylist()
                ],
                pa.list_(pa.string()),
            )

    return F.arrow_udf(process_batches, "array<string>").asNondeterministic()(prompts)


def recorded_call(
    text: Column, error: Column, token_counts: tuple[Column | None, ...] = (None, None)
) -> Column:
    """Convert a logged call to the ``call_model`` result struct. ``token_counts`` is (prompt, generated)."""
    return F.struct(text, *map(F.lit, token_counts), error).cast(
        from_arrow_type(CALL_RESULT_TYPE)
    )


def fill_missing_call(call: Column) -> Column:
    """Replace a null ``recorded_call`` with a failed call result."""
    return F.coalesce(call, recorded_call(F.lit(None), F.lit(NOT_RECORDED_ERROR)))
