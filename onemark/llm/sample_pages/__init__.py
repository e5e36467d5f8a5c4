"""A small labelled dataset for training the extractor when no other training data is available.

The layouts and articles in this folder are synthetic. Each article line is one main-content block,
and the first is the headline. Every article is rendered in every layout with progressively less
markup: unchanged, without article markers, without any semantic tags or attributes, and finally
with paragraphs and headings converted to divs. Each variant is also generated with ROT13 class and
id names to simulate an unknown language. This teaches the decision tree to fall back on text and
link features when the markup is uninformative. Text lengths, inserted ads and blank layout sections
are randomized so that it cannot overfit to lengths and positions.
"""

import codecs
import re
from collections.abc import Iterator
from html import unescape
from importlib.resources import files
from itertools import cycle, islice, product
from math import ceil
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Patterns for each markup-stripping step: (tags to replace with div, attribute values to remove).
_STEPS = (
    ("article|main", '[^"]*(article|content|main|post|story)[^"]*'),
    ("aside|footer|form|header|nav|section", '[^"]*'),
    (r"p|h\d", ""),
)
_TEXT = re.compile(r"(?<=>)[^<>{}]+(?=<)")
_NAME = re.compile(r'(?:(?<= class=")|(?<= id="))[^"]*')
_BLANK_PROBABILITY = 0.15
_INSERT_PROBABILITY = 0.3
_ORIGINAL_MARKUP_SAMPLES = 2


def generate_labelled_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate training pages with columns `layout`, `html`, `main_blocks` and `marked_up`."""
    columns = ["layout", "html", "main_blocks", "marked_up"]
    return spark.createDataFrame(
        pa.table(list(zip(*_generate_pages(Random(seed)))), names=columns)
    )


def _generate_pages(rng: Random) -> Iterator[tuple[str, str, list[str], bool]]:
    inserts = [
        line for _, lines in _read_html_files("inserts") for line in lines.splitlines()
    ]
    variants = product(
        [0] * _ORIGINAL_MARKUP_SAMPLES + [*range(1, len(_STEPS) + 1)], (False, True)
    )
    combinations = product(
        _read_html_files("layouts"),
        [*_read_html_files("articles"), ("none", "\n")],
        variants,
    )
    for (
        (layout, template),
        (_, article),
        (strip_level, obfuscate_names),
    ) in combinations:
        headline, *body_lines = article.splitlines()
        lines, body = [_randomize_text_length(line, rng) for line in body_lines], ""
        for line in lines:
            body += line
            if (
                strip_level < 2
                and line.endswith("</p>")
                and rng.random() < _INSERT_PROBABILITY
            ):
                body += _randomize_text_length(rng.choice(inserts), rng)
        html = (
            _randomize_layout(template, rng)
            .replace("{headline}", headline)
            .replace("{body}", body)
        )
        html = re.sub("(<h1>[^<]*</h1>)(<header>)", r"\2\1", html)
        for tag_pattern, attribute_pattern in _STEPS[:strip_level]:
            html = re.sub(rf"(</?)({tag_pattern})\b", r"\1div", html)
            html = re.sub(f' (class|id|role)="{attribute_pattern}"', "", html)
        if obfuscate_names:
            html = _NAME.sub(lambda match: codecs.encode(match[0], "rot13"), html)
        main_blocks = [
            unescape(re.sub("<[^>]*>", "", line)) for line in [headline, *lines]
        ]
        yield layout, html, main_blocks, not strip_level and not obfuscate_names


def _randomize_layout(template: str, rng: Random) -> str:
    """Vary text lengths and randomly blank single lines or all text before or after the article."""

    def maybe_remove_text(html: str) -> str:
        return _TEXT.sub("", html) if rng.random() < _BLANK_PROBABILITY else html

    lines = "".join(
        maybe_remove_text(_randomize_text_length(line, rng))
        for line in template.splitlines()
    )
    return "{body}".join(map(maybe_remove_text, lines.split("{body}")))


def _randomize_text_length(html: str, rng: Random) -> str:
    def resize_text(match: re.Match) -> str:
        words = match[0].split()
        return " ".join(
            islice(cycle(words), ceil(len(words) * 2 ** rng.uniform(-1.5, 1)))
        )

    return _TEXT.sub(resize_text, html)


def _read_html_files(folder: str) -> list[tuple[str, str]]:
    paths = (files(__name__) / folder).iterdir()
    return sorted(
        (path.name.removesuffix(".html"), path.read_text("utf-8")) for path in paths
    )
