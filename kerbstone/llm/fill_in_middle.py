"""Fill-in-the-middle (FIM): move a span of each text to its end to train a model on infilling.

See Bavarian et al., "Efficient training of language models to fill in the middle" (2022). The UDF
only locates the two split points. Native Spark expressions generate the random draws and rearrange
and restore the text, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import fenwick

PARTS = ("prefix", "middle", "suffix")
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transformation.

    `percent` is the percentage of texts to split, and `unit` selects line, word or character
    boundaries. A line includes its line feed, and a word includes its trailing whitespace.
    `spm_percent` is the percentage of split texts that use suffix-prefix-middle order. Each part
    is preceded by its marker.
    """

    seed: int = 0
    percent: int = 50
    spm_percent: int = 50
    unit: str = "line"
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        if self.unit not in fenwick.UNITS:
            raise ValueError(f"the unit must be one of {fenwick.UNITS}")
        if not all(0 <= percent <= 100 for percent in (self.percent, self.spm_percent)):
            raise ValueError("percentages must lie within 0 and 100")
        for (part, marker), (other_part, other_marker) in product(
            self.markers.items(), repeat=2
        ):
            overlaps = any(
                other_marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if overlaps or (part != other_part and marker in other_marker):
                raise ValueError(
                    "markers that overlap could not be told apart afterwards"
                )

    @property
    def markers(self) -> dict[str, str]:
        return {part: getattr(self, part) for part in PARTS}


def fill_in_middle(
    docs: DataFrame, rule: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to `text` and add `n` (the unit count), `form`, `prefix_chars` and `middle_chars`.

    `form` is `psm`, `spm` or `plain`; both lengths are null for `plain`. All random draws derive
    from the SHA-256 of the seed and `doc_id`, so reruns are deterministic and rows with the same ID
    use the same draws. The middle is empty when the split points coincide. A text stays plain if it
    is empty, contains a marker or has a null ID.

    Null text becomes an empty string, and invalid UTF-8 bytes become the replacement character.
    Texts are never truncated, and each input row produces one output row. Other columns pass
    through unless they share a name with an output column.
    """

    def find_splits(texts: pa.Array, draw_a: pa.Array, draw_b: pa.Array) -> pa.Array:
        return fenwick.find_split_points(texts, draw_a, draw_b, rule.unit)

    text = F.col("text")
    prefix_len = F.col("cuts.prefix_chars")
    middle_len = F.col("cuts.middle_chars")
    draws = [
        F.expr(f"nvl(bigint(conv(substr(hex, {8 * n + 1}, 8), 16, 10)), 0)")
        for n in range(4)
    ]
    is_plain = F.isnull("hex") | (text == "") | (draws[2] % 100 >= rule.percent)
    for marker in rule.markers.values():
        is_plain |= text.contains(marker)
    form = F.when(is_plain, "plain").when(draws[3] % 100 < rule.spm_percent, "spm")
    parts = {
        "prefix": F.substr(text, F.lit(1), prefix_len),
        "middle": F.substr(text, prefix_len + 1, middle_len),
        "suffix": F.substr(text, prefix_len + middle_len + 1),
    }
    output = F.when(F.col("form") == "plain", text)
    for name, order in ORDERS.items():
        segments = (
            column
            for part in order
            for column in (F.lit(rule.markers[part]), parts[part])
        )
        output = output.when(F.col("form") == name, F.concat(*segments))
    row = F.col("row").withField("text", output).withField("n", F.col("cuts.n"))
    row = row.withField("form", F.col("form"))
    for name, length in (("prefix_chars", prefix_len), ("middle_chars", middle_len)):
        row = row.withField(name, F.when(F.col("form") != "plain", length))
    return (
        docs.select(
            F.struct("*").withField("text", F.lit("")).alias("row"),
            F.expr("coalesce(make_valid_utf8(string(text)), '') AS text"),
            F.expr(f"sha2('{rule.seed}:' || doc_id, 256) AS hex"),
        )
        .withColumn(
            "cuts", F.arrow_udf(find_splits, fenwick.SPLIT_SCHEMA)(text, *draws[:2])
        )
        .withColumn("form", form.otherwise("psm"))
        .select(F.inline(F.array(row)))
    )


def restore_text(
    text: Column | str, form: Column | str, rule: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the `text` and `form` produced by `fill_in_middle`."""
    text, form = (
        F.col(name) if isinstance(name, str) else name for name in (text, form)
    )
    original = F.when(form == "plain", text)
    for name, order in ORDERS.items():
        first_marker, second_marker, third_marker = (
            rule.markers[part] for part in order
        )
        head = F.substr(
            F.substring_index(text, third_marker, 1), F.lit(len(first_marker) + 1)
        )
        parts = (
            F.substring_index(head, second_marker, 1),
            F.substring_index(head, second_marker, -1),
            F.substring_index(text, third_marker, -1),
        )
        original = original.when(
            form == name, F.concat(*(parts[order.index(p)] for p in PARTS))
        )
    return original
