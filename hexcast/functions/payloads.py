"""The JSON messages of the model endpoint.

A call is `{"dataframe_split": {"columns": ["cell_id"], "data": [[1], [2]]}}`, and its answer is
`{"predictions": [-91.5, null]}`, with one value per key in the same order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from hexcast.domain import CELL_KEY

_ENVELOPE_SCHEMA = """
    documents array<struct<dataframe_split: struct<columns: array<string>, data: array<array<bigint>>>, seal: string>>,
    unreadable string
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def encode_request(cells: Column | str, key: str = CELL_KEY) -> Column:
    """The payload that asks for an array of cell ids."""
    table = struct(
        lit([key]).alias("columns"), transform(cells, lambda c: array(c)).alias("data")
    )
    return to_json(struct(table.alias("dataframe_split")))


def decode_request(payload: Column | str, key: str = CELL_KEY) -> Column:
    """The array of cell ids in a payload, or null if anything about the payload is wrong.

    It must be one JSON object that names exactly the column `key` and has one or more entries, each a list of one
    plain 64-bit integer.
    """
    # `from_json` ignores whatever follows a document. Only if the payload is exactly one value does a second
    # document, which the payload cannot forge, turn up right behind it.
    seal = xxhash64(payload).cast("string")
    sealed = concat(lit('{"documents":['), payload, lit(',{"seal":'), seal, lit("}]}"))

    def keys_in(envelope: Column) -> Column:
        table = get(envelope["documents"], 0)["dataframe_split"]
        is_valid = (
            envelope["unreadable"].isNull()
            & (get(envelope["documents"], 1)["seal"] == seal)
            & (table["columns"] == lit([key]))
            & (size(table["data"]) > 0)
            & forall(
                table["data"],
                lambda entry: (size(entry) == 1) & get(entry, 0).isNotNull(),
            )
        )
        return when(is_valid, flatten(table["data"]))

    # Passing the parsed envelope as the argument of a lambda has it parsed once.
    return get(
        transform(
            array(from_json(sealed, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)), keys_in
        ),
        0,
    )


def encode_response(predictions: Column) -> Column:
    """The response that carries an array of predictions, null ones included."""
    return to_json(struct(predictions.alias("predictions")))


def decode_response(response: Column | str) -> Column:
    """The array of predictions in a response."""
    return from_json(response, "predictions array<double>")["predictions"]
