"""Serialize chat turns to text and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class Template:
    """A chat template that formats each turn as `start`, role, `separator`, text and `end`.

    Within roles and texts, these markers and the `reserved` control strings of other chat formats are escaped by
    inserting a backslash after their first character. Already escaped occurrences get an extra backslash, which makes
    escaping reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if len(set(self.controls)) < len(self.controls) or any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings must be distinct, have two or more characters and no backslash, "
                "and begin with characters that occur nowhere else in them."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which can appear in escaped text."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in `text`."""
        return regexp_replace(text, self._first_characters, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        return regexp_replace(text, rf"({self._first_characters})\\", "$1")

    def header(self, role: Column) -> Column:
        """Build a turn header from the start marker, escaped role and separator."""
        return concat(lit(self.start), self.escape(role), lit(self.separator))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with unescaped `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            header, body = (
                substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = substring_index(header, self.start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    @property
    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
