"""Sequential, pure-Python reference implementation of billing, used to verify the Spark jobs."""

from collections import Counter, defaultdict

from tollbook.schemas import BILLED_RECORD


class QuotaLedger:
    """Tracks quota balances, applying debits and grants one at a time."""

    def __init__(self, quotas: list[dict]) -> None:
        self._rows = quotas
        self.used: Counter = Counter()
        values_by_key = defaultdict(set)
        for row in quotas:
            values_by_key[row["un"], row["group_id"]].add(tuple(row.values())[2:])
        self.unusable = {
            key
            for key, values in values_by_key.items()
            if len(values) > 1 or None in (*key, *min(values))
        }
        self.quotas = {
            key: min(values)
            for key, values in values_by_key.items()
            if key not in self.unusable
        }

    def balances(self) -> Counter:
        """Return the expected quota table rows with current balances, as a multiset."""
        return Counter(
            (*key, *self.quotas.get(key, tuple(row.values())[2:]))
            for row in self._rows
            for key in [(row["un"], row["group_id"])]
        )

    def accepts(self, row: dict) -> bool:
        """Return whether a pool row is pending and billable."""
        text = "".join(value for value in row.values() if isinstance(value, str))
        if (
            row["exp"] != 0
            or None in (row["type"], row["bn"])
            or {"\r", "\n"} & set(text)
        ):
            return False
        return row["type"] != 7 or (
            row["duration"] is not None and not self.unusable & set(_quota_keys(row))
        )

    def grant(self, grant: dict) -> None:
        """Apply a grant if it is valid."""
        key = (grant["un"], grant["group_id"])
        amount = grant["amount"]
        if None in grant.values() or amount < 0 or key in self.unusable:
            return
        if grant["grant_kind"] == "add" and key in self.quotas:
            self.quotas[key] = (self.quotas[key][0] + amount, *self.quotas[key][1:])
        elif grant["grant_kind"] in ("add", "set"):
            self.quotas[key] = (amount, grant["on_limit"], grant["off_limit"])

    def rate(self, message: dict) -> list[tuple]:
        """Rate each SMS segment, returning (id, segment, in_total, in_group, code) tuples."""
        rated = []
        for segment in range(1, message["duration"] + 1):
            (in_total, total_code), (in_group, group_code) = map(
                self._draw, _quota_keys(message)
            )
            code = group_code if in_total or message["tag"] == "MTS" else total_code
            rated.append((message["id"], segment, in_total, in_group, code))
        return rated

    def export(
        self, pool: list[dict], records_per_file: int = 50_000
    ) -> dict[str, bytes]:
        """Build billing files from the accepted pool rows and mark those rows as exported."""
        accepted = sorted(filter(self.accepts, pool), key=lambda row: row["id"])
        files = {}
        for start in range(0, len(accepted), records_per_file):
            batch = accepted[start : start + records_per_file]
            text = "".join(
                _format_line(line) for row in batch for line in self.lines(row)
            )
            files[f"cdr_{batch[0]['id']}_{len(batch)}.txt"] = text.encode(
                "cp1251", "replace"
            )
        for row in accepted:
            row["exp"] = 1
        return files

    def lines(self, row: dict) -> list[dict]:
        """Return the billing lines for an accepted row as typed records."""
        if row["type"] == 7:
            return [row | {"duration": 0, "tag": rated[-1]} for rated in self.rate(row)]
        is_long_number = len(row["bn"].split(":::")[0]) >= 11
        return [
            row | {"bn": row["bn"].removeprefix("8") if is_long_number else row["bn"]}
        ]

    def _draw(self, key: tuple | None) -> tuple[bool, str | None]:
        self.used[key] += 1
        balance, on_limit, off_limit = self.quotas.get(key, (0, None, None))
        if balance <= 0:
            return False, off_limit
        self.quotas[key] = (balance - 1, on_limit, off_limit)
        return True, on_limit


def numbered_lines(files: dict[str, bytes]) -> Counter:
    """Return the lines of billing files as a multiset of (file name, line number, text)."""
    return Counter(
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(
            content.decode("cp1251").split("\r\n")[:-1], start=1
        )
    )


def _quota_keys(message: dict) -> list[tuple | None]:
    payer = message["bn"].split(":")[-1] if ":::" in message["bn"] else message["un"]
    return [
        (payer, group) if payer and group else None
        for group in ("TOTAL", message["tag"])
    ]


def _format_line(line: dict) -> str:
    line = line | {"starttime": f"{line['starttime']:%Y%m%d%H%M%S}"}
    fields = ("" if line[name] is None else str(line[name]) for name in BILLED_RECORD)
    return ";".join(fields) + "\r\n"
