"""Extract the main text of web pages using line-block text density.

Once markup is stripped, an article is a run of long lines, while the surrounding markup leaves
empty ones. The text length of a sliding block of lines rises sharply where the article starts and
drops to zero where it ends. See Chen, "General web page content extraction based on the line-block
distribution function", 2010.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.llm.batches import map_texts
from botsieve.llm.markup import Line, strip_markup


@dataclass(frozen=True)
class LineBlockConfig:
    """Block size and length thresholds for detecting main content.

    A content block must reach both ``surge_chars`` characters and ``surge_share`` of the page's
    longest block, with the relative threshold capped at ``ample_chars``. The longest block always
    qualifies, so even very short articles are found. Text that the page marks as main content
    bypasses the thresholds.
    """

    block_lines: int = 3
    surge_chars: int = 120
    surge_share: float = 0.4
    ample_chars: int = 300

    def main_text(self, html: str) -> str:
        lines = strip_markup(html, wide_gap=self.block_lines)
        content_lines = (
            line for start, stop in self.spans(lines) for line in lines[start:stop]
        )
        return " ".join(line.text for line in content_lines if line.text)

    def distribution(self, lines: list[Line]) -> list[int]:
        """Return the text length of the block ending at each line."""
        cumsum = [0] * self.block_lines + list(
            accumulate(line.length for line in lines)
        )
        return [
            cumsum[end + self.block_lines] - cumsum[end] for end in range(len(lines))
        ]

    def spans(self, lines: list[Line]) -> list[tuple[int, int]]:
        """Return the trimmed line range of each run of non-empty blocks that contains content."""
        lengths = self.distribution(lines)
        max_length = max(lengths, default=0)
        relative_threshold = min(self.surge_share * max_length, self.ample_chars)
        threshold = min(max_length, max(self.surge_chars, relative_threshold))
        spans = []
        for has_text, run in groupby(
            range(len(lengths)), key=lambda end: lengths[end] > 0
        ):
            non_empty = [end for end in run if lines[end].length]
            if has_text and any(
                lines[end].main or lengths[end] >= threshold for end in non_empty
            ):
                spans.append((non_empty[0], non_empty[-1] + 1))
        return spans


def with_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, or an empty string if there is none.

    Entities are decoded, and whitespace and block breaks collapse to single spaces. Null pages are
    treated as empty, malformed HTML is parsed best-effort, and rows are processed independently.
    """

    def extract(html_batch: list[str]) -> list[str]:
        return [config.main_text(html) for html in html_batch]

    return pages.withColumn("text", map_texts(pages, extract, pa.string(), "html"))
