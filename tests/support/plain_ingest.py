"""Pure-Python reference implementation of archive extraction and parsing, used to verify the Spark jobs."""

import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

from erario.vocabulary import EXTRACT_HEADERS, TOTAL_LABELS

# Python also treats the four information separators as whitespace; Unicode does not.
WHITESPACE_CHARS = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)


class ArchiveMember(NamedTuple):
    """An unpacked file's source archive and content."""

    archive_path: str
    content: bytes


class ParsedLine(NamedTuple):
    """A non-empty record with its parsing problems and its ledger row (None if rejected)."""

    file_path: str
    line_no: int
    problems: dict[str, str]
    row: tuple | None


def is_archive(path: str) -> bool:
    """Return whether the path is a ZIP file directly under a top-level folder."""
    return path.count("/") == 1 and path.endswith(".zip")


def is_extract(path: str) -> bool:
    """Return whether the path is a CSV file directly under a year folder."""
    return bool(re.fullmatch(r"[0-9]{4}/[^/]*\.csv", path))


def entries(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each file in archive order, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def sanitize_member_name(name: str) -> str:
    """Return a safe relative path by dropping empty, ``.`` and ``..`` segments."""
    return "/".join(
        segment for segment in name.split("/") if segment not in ("", ".", "..")
    )


def unpack(files: Mapping[str, bytes]) -> dict[str, ArchiveMember]:
    """Unpack archives in path order, letting later entries overwrite earlier ones."""
    return {
        f"{path.split('/')[0]}/{sanitize_member_name(name)}": ArchiveMember(
            path, content
        )
        for path in sorted(filter(is_archive, files))
        for name, content in entries(files[path]) or []
        if sanitize_member_name(name)
    }


def unpack_files(files: Mapping[str, bytes]) -> dict[str, bytes]:
    """Return the content of each unpacked file, keyed by output path."""
    return {path: member.content for path, member in unpack(files).items()}


def fields(line: str) -> list[str] | None:
    """Split a semicolon-delimited line into unquoted fields, or return None if its quoting is malformed."""
    values, state = [""], "start"
    for character in line:
        if character == ";" and state != "quoted":
            values.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            values[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else values


def number(raw_value: str | None, is_amount: bool) -> int | Decimal | None:
    """Parse a Brazilian-format amount or integer, returning None if it is invalid or out of range."""
    text = (raw_value or "").strip(WHITESPACE_CHARS).replace(".", "")
    if not re.fullmatch(
        r"[+-]?[0-9]+(,[0-9]+)?" if is_amount else r"[+-]?[0-9]+", text
    ):
        return None
    if not is_amount:
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    amount = Decimal(text.replace(",", ".")).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=500)
    )
    return amount + 0 if abs(amount) < 10**16 else None


def kind(account: str | None) -> str:
    """Classify an account label by its level in the account hierarchy."""
    label = (account or "").strip(WHITESPACE_CHARS)
    code, dash, _ = label.partition("-")
    code_mask = re.sub("[0-9]", "9", code.rstrip(WHITESPACE_CHARS)) + dash
    levels = {
        "agregado": label in TOTAL_LABELS,
        "agregado_subfuncao": label[:2] == "FU" and "Demais Subfunções" in label,
        "subfuncao": code_mask == "99.999-",
        "funcao": code_mask == "99-",
    }
    return next((level for level, matches in levels.items() if matches), "outro")


def decode_lines(content: bytes) -> list[str]:
    """Decode Latin-1 content and split it into lines without line endings."""
    return re.split(r"\r?\n", content.decode("latin-1"))


def header(content: bytes) -> list[str]:
    """Return the column names from the header on line 4."""
    line = "".join(decode_lines(content)[3:4])
    return [name.strip(WHITESPACE_CHARS) for name in fields(line) or []] if line else []


def is_usable(content: bytes) -> bool:
    """Return whether the header contains the required entity and account columns."""
    return {"Instituição", "Conta"} <= set(header(content))


def _parse_line(
    path: str, line_no: int, text: str, header_names: list[str]
) -> ParsedLine:
    values = fields(text)
    if values is None or len(values) > len(header_names):
        return ParsedLine(
            path,
            line_no,
            {"broken_quoting" if values is None else "surplus_fields": text},
            None,
        )
    problems = {"short_line": text} if len(values) < len(header_names) else {}
    values_by_header = dict(reversed(list(zip(header_names, values))))
    row = {
        column: values_by_header.get(name) or None
        for column, name in EXTRACT_HEADERS.items()
    }
    for column in ("entity_code", "population", "amount"):
        raw_value, row[column] = row[column], number(row[column], column == "amount")
        if raw_value and row[column] is None:
            problems[f"bad_{column}"] = raw_value
    return ParsedLine(
        path, line_no, problems, (*row.values(), int(path[:4]), kind(row["account"]))
    )


def lines(files: Mapping[str, bytes]) -> Iterator[ParsedLine]:
    """Yield the parsed records of every extract with a usable header."""
    for path, content in files.items():
        if is_extract(path) and is_usable(content):
            header_names = header(content)
            for line_no, text in enumerate(decode_lines(content)[4:], 5):
                if text:
                    yield _parse_line(path, line_no, text, header_names)


def ledger(files: Mapping[str, bytes]) -> list[tuple]:
    """Return the consolidated ledger rows for the given extracts."""
    return [line.row for line in lines(files) if line.row]
