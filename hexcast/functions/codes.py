"""Fixed integer encodings for categories. Codes are independent of the data, so existing models stay compatible."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, coalesce, col, get, lit

UNKNOWN_CODE = -1
UNKNOWN_LABEL = "Unknown"


@dataclass(frozen=True)
class CodeBook:
    """Mapping of raw category values to display labels. Each value's code is its zero-based index in the mapping."""

    labels: Mapping[str, str]

    @property
    def codes(self) -> list[int]:
        """All codes in tie-break order: ascending, with `UNKNOWN_CODE` last."""
        return [*range(len(self.labels)), UNKNOWN_CODE]

    def encode(self, text: Column | str) -> Column:
        """Encode by exact match, including case and whitespace. Null and unmatched values map to `UNKNOWN_CODE`."""
        position = array_position(
            lit(list(self.labels)), col(text) if isinstance(text, str) else text
        )
        return coalesce(position.cast("int"), lit(0)) + UNKNOWN_CODE

    def decode(self, code: Column | str) -> Column:
        """Return the display label for a code. Null and unrecognised codes map to `UNKNOWN_LABEL`."""
        return coalesce(get(lit(list(self.labels.values())), code), lit(UNKNOWN_LABEL))

    def dominant(self, counts: Column | str) -> Column:
        """Return the most frequent code, given an array of counts in the same order as `codes`."""
        return get(
            lit(self.codes), array_position(counts, array_max(counts)).cast("int") - 1
        )


# Raw value and display label of each category, in code order.
NETWORKS = CodeBook(
    {
        "NETWORK_TYPE_LTE": "LTE",
        "NETWORK_TYPE_NR": "NR (5G)",
        "NETWORK_TYPE_UMTS": "UMTS",
        "NETWORK_TYPE_HSPAP": "HSPAP",
        "NETWORK_TYPE_HSPA": "HSPA",
    }
)
TOWER_TYPES = CodeBook({"macro": "Macro", "small_cell": "Small Cell"})
BANDS = CodeBook({"n71": "n71", "B66": "B66", "n41": "n41", "B2": "B2"})
