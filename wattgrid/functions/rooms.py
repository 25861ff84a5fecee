"""Room labels as people type them, brought to one spelling."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def room_label(area: Column | str) -> Column:
    """``area`` without white space at its ends, in lower case and composed Unicode form (NFC).

    Spark has no function for Unicode forms. Only labels with characters
    beyond ASCII, a small share, go through Arrow for that.
    """
    label = F.lower(F.btrim(area, F.lit(WHITE_SPACE)))
    beyond_ascii = F.octet_length(label) > F.char_length(label)

    # Defined here, so that it travels with the job to executors without this package.
    def composed(labels: pa.Array) -> pa.Array:
        typed = labels.dictionary_encode()
        known = [unicodedata.normalize("NFC", label) for label in typed.dictionary.to_pylist()]
        return pa.array(known, pa.string()).take(typed.indices)

    return F.coalesce(F.arrow_udf(composed, "string")(F.when(beyond_ascii, label)), label)
