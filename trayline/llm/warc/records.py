"""Parse and serialize the records of a single WARC file (ISO 28500)."""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Header fields with a dedicated column. All other fields go in the ``headers`` map.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

Record = dict[str, object]

_FIELD_TO_COLUMN = {field.lower(): column for column, field in FIELDS.items()}
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class MalformedArchiveError(ValueError):
    """Raised when a file contains an invalid or truncated WARC record."""


def read_records(
    stream: BinaryIO, predicate: Callable[[Record], bool], with_content: bool
) -> Iterator[Record]:
    """Yield records whose header matches ``predicate``, seeking past the content of the rest."""
    while (record := _read_header(stream)) is not None:
        length = record["content_length"]
        is_match = predicate(record)
        if is_match and with_content:
            record |= _split_content(stream.read(length), record["content_type"])
        else:
            stream.seek(length, io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise MalformedArchiveError(
                f"The record {record['record_id']} is not {length} bytes long"
            )
        if is_match:
            yield record


def format_record(record: Mapping[str, object]) -> bytes:
    """Serialize a record, computing its Content-Length and omitting null fields.

    Control characters in the header are percent-encoded so that a value cannot terminate it early.
    """
    content = (record.get("http_header") or "").encode("latin-1") + (
        record.get("payload") or b""
    )
    values = {**record, "content_length": len(content)}
    fields = [(field, values.get(column)) for column, field in FIELDS.items()]
    extra_headers = dict(record.get("headers") or ())
    fields += [
        (field, value)
        for field, value in extra_headers.items()
        if field.lower() not in _FIELD_TO_COLUMN
    ]
    lines = (f"{field}: {value}" for field, value in fields if value is not None)
    escaped_lines = (
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode()
        + content
        + b"\r\n\r\n"
    )


def _read_header(stream: BinaryIO) -> Record | None:
    while (version := stream.readline(16)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise MalformedArchiveError(f"A record starts with {version!r}")

    lines: list[str] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and lines:
            lines[-1] += " " + line.strip()
        else:
            lines.append(line)

    record: Record = dict.fromkeys(FIELDS)
    extra_headers: dict[str, str] = {}
    for line in lines:
        field, _, value = (part.strip() for part in line.partition(":"))
        if column := _FIELD_TO_COLUMN.get(field.lower()):
            record[column] = value
        else:
            extra_headers[field] = (
                f"{extra_headers[field]}, {value}" if field in extra_headers else value
            )
    if not (record["content_length"] or "").isdecimal():
        raise MalformedArchiveError(
            f"The record {record['record_id']} states no length"
        )
    return record | {
        "content_length": int(record["content_length"]),
        "headers": extra_headers,
    }


def _split_content(content: bytes, content_type: str | None) -> Record:
    """Split content into the HTTP header (with its trailing blank line) and the raw payload."""
    is_http = (content_type or "").lower().startswith("application/http")
    if is_http and (blank_line := _END_OF_HTTP_HEADER.search(content)):
        offset = blank_line.end()
        return {
            "http_header": content[:offset].decode("latin-1"),
            "payload": content[offset:],
        }
    return {"http_header": None, "payload": content}
