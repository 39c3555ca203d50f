"""Word-overlap stubs that let the answering and grading jobs run without a language model.

They parse the default prompts and respond in the requested formats. They are baselines for
comparison with a real model and do not measure answer quality.
"""

import re

from siftmill.operators.retrieval.language_models import Completion


def _extract_tag_content(prompt: str, tag: str) -> str:
    return prompt.partition(f"<{tag}>\n")[2].rpartition(f"\n</{tag}>")[0]


def _extract_words(text: str) -> set[str]:
    return set(re.findall(r"\w{3,}", text.lower()))


def _make_completion(prompt: str, text: str) -> Completion:
    return Completion(text, len(prompt.split()), len(text.split()))


def extractive_answerer():
    """Return a model that answers with the two source sentences sharing the most words with the question."""

    def answer(prompt: str) -> Completion:
        question_words = _extract_words(_extract_tag_content(prompt, "question"))
        _, *parts = re.split(
            r"(?m)^\[(\d+)\] \(Source: .*\)\n", _extract_tag_content(prompt, "sources")
        )
        scored_sentences = [
            (
                len(question_words & _extract_words(sentence)),
                f"{sentence.strip()} [{source_number}]",
            )
            for source_number, text in zip(parts[::2], parts[1::2], strict=True)
            for sentence in re.split(r"(?<=[.!?])\s+", text)
        ]
        top_sentences = [
            sentence
            for overlap, sentence in sorted(
                scored_sentences, key=lambda pair: -pair[0]
            )[:2]
            if overlap
        ]
        return _make_completion(
            prompt,
            " ".join(top_sentences) or "The sources do not answer this question.",
        )

    return answer


def overlap_grader():
    """Return a model that grades by word overlap between the question, the sources and the answer."""

    def grade(prompt: str) -> Completion:
        question, sources, answer = (
            _extract_words(_extract_tag_content(prompt, tag))
            for tag in ("question", "sources", "answer")
        )
        overlaps = {
            "faithfulness": len(answer & sources) / max(len(answer), 1),
            "relevance": len(question & answer) / max(len(question), 1),
            "completeness": len(question & sources & answer)
            / max(len(question & sources), 1),
        }
        overlap = overlaps.get(
            _extract_tag_content(prompt, "criterion"),
            sum(overlaps.values()) / len(overlaps),
        )
        return _make_completion(
            prompt,
            f"Score: {1 + round(4 * overlap)}\nExplanation: The word overlap is {overlap:.0%}.",
        )

    return grade
