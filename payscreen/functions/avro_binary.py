"""Avro's binary encoding of single records, for messages outside Avro files.

Spark's ``to_avro`` and ``from_avro`` need a package that many clusters lack.  These
helpers turn a schema into a function on one value; Spark hands them Arrow batches.
"""

from __future__ import annotations

import struct
from collections.abc import Callable


def _number(value: int) -> bytes:
    """Zigzag, then seven bits a byte, lowest first."""
    value = value << 1 ^ value >> 63
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _text(value: str) -> bytes:
    data = value.encode("utf-8")
    return _number(len(data)) + data


def encoder(schema) -> Callable[[object], bytes]:
    """A function from a value of ``schema`` (parsed JSON) to its bytes; records are dicts, maps lists of pairs."""
    if isinstance(schema, list):
        index = {kind == "null": (_number(i), encoder(kind)) for i, kind in enumerate(schema)}

        def union(value):
            head, write = index[value is None]
            return head + write(value)

        return union
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        fields = [(field["name"], encoder(field["type"])) for field in schema["fields"]]
        return lambda value: b"".join([write(value[name]) for name, write in fields])
    if kind == "enum":
        return {symbol: _number(i) for i, symbol in enumerate(schema["symbols"])}.__getitem__
    if kind == "map":
        write = encoder(schema["values"])
        return lambda value: (_number(len(value)) + b"".join([_text(k) + write(v) for k, v in value]) if value else b"") + b"\0"
    return {
        "null": lambda value: b"",
        "boolean": lambda value: b"\1" if value else b"\0",
        "int": _number,
        "long": _number,
        "double": lambda value: struct.pack("<d", value),
        "string": _text,
    }[kind]


class Reader:
    """Reads values one after the other from the bytes of a record."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, size: int) -> bytes:
        self.at += size
        if size < 0 or self.at > len(self.data):
            raise ValueError("an Avro record ends too early")
        return self.data[self.at - size : self.at]

    def number(self) -> int:
        value = shift = 0
        while True:
            byte = self.take(1)[0]
            value |= (byte & 127) << shift
            if byte < 128:
                return value >> 1 ^ -(value & 1)
            shift += 7

    def text(self) -> str:
        return self.take(self.number()).decode("utf-8")

    def read(self, schema):
        """The next value, which has this schema."""
        if isinstance(schema, list):
            return self.read(schema[self.number()])
        kind = schema["type"] if isinstance(schema, dict) else schema
        if kind == "record":
            return {field["name"]: self.read(field["type"]) for field in schema["fields"]}
        if kind == "enum":
            return schema["symbols"][self.number()]
        if kind == "map":
            return self.entries(schema["values"])
        if kind == "double":
            return struct.unpack("<d", self.take(8))[0]
        if kind == "boolean":
            return self.take(1) != b"\0"
        return {"null": lambda: None, "int": self.number, "long": self.number, "string": self.text}[kind]()

    def entries(self, kind) -> list[tuple]:
        """A map comes in blocks; a negative count is followed by the block's size in bytes."""
        out = []
        while count := self.number():
            if count < 0:
                self.number()
            out += [(self.text(), self.read(kind)) for _ in range(abs(count))]
        return out
