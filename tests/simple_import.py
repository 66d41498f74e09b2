"""Row-by-row Python reference implementation of the import, used to validate the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter
from copy import deepcopy
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from stillroom.catalog import CATALOG_TABLES, Catalog
from tests.builders import read_rows, row_multiset

Tables = dict[str, list[dict]]

_feed_order = itemgetter("src_file", "src_pos")


def catalog_rows(data_dir: str) -> Tables:
    return {name: read_rows(data_dir, name) for name in CATALOG_TABLES}


def assert_same_catalog(catalog: Catalog, expected: Tables) -> None:
    for name, df in catalog.tables().items():
        assert row_multiset(df) == Counter(
            map(itemgetter(*df.columns), expected[name])
        ), name


def reference_import(
    before: Tables,
    vendor_feed: list[dict],
    flavor_feed: list[dict],
    supplier_id: int = 2,
    supplier_links_only: bool = False,
) -> Tables:
    """Return the expected catalog after one import of the vendor and flavor feeds."""
    after = deepcopy(before)
    feeds = (sorted(feed, key=_feed_order) for feed in (vendor_feed, flavor_feed))
    vendors, flavors = _stage(*feeds)
    _merge("vendor", vendors, before, after, supplier_id, supplier_links_only)
    resolved = []
    for record in flavors:
        join_key = (supplier_id, record.pop("vendor_identifier"))
        links = after["vendor_identifier"]
        ids = [
            r["vendor_id"]
            for r in links
            if (r["data_supplier_id"], r["identifier"]) == join_key
        ]
        if ids:
            resolved.append({**record, "vendor_id": min(ids)})
    _merge("flavor", resolved, before, after, supplier_id, supplier_links_only)
    return after


def _parse_density(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    ):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return value if abs(value) < 10 else None


def _is_valid_record(record: dict) -> bool:
    return (
        record["name"] is not None
        and max(len(record["name"]), len(record["slug"] or "")) <= 200
    )


def _stage(
    vendor_feed: list[dict], flavor_feed: list[dict]
) -> tuple[list[dict], list[dict]]:
    accepted = [
        record
        for record in flavor_feed
        if record["confirmed"] and not record["rejected"]
    ]
    vendor_sids = [(record["vendor"] or {}).get("mix_sid") for record in accepted]
    vendors_by_sid: dict[str, dict] = {}
    for record in vendor_feed:
        if record["mix_sid"] is not None:
            vendors_by_sid.setdefault(record["mix_sid"], record)
    vendors = [
        {
            "identifier": sid,
            "name": r["name"],
            "slug": r["slug"],
            "code": r["abbreviation"],
        }
        for sid, r in vendors_by_sid.items()
        if sid in vendor_sids and _is_valid_record(r)
        if r["abbreviation"] is not None and len(r["abbreviation"]) <= 5
    ]
    sid_counts = Counter(
        record["mix_sid"] for record in accepted if record["mix_sid"] is not None
    )
    flavors = [
        {
            "identifier": record["mix_sid"],
            "vendor_identifier": vendor_sid,
            "name": record["name"],
            "slug": record["slug"],
            "density": _parse_density(record["density"]),
        }
        for record, vendor_sid in zip(accepted, vendor_sids)
        if sid_counts[record["mix_sid"]] == 1
        and vendor_sid in vendors_by_sid
        and _is_valid_record(record)
        if record["density"] is None or _parse_density(record["density"]) is not None
    ]
    return vendors, flavors


def _merge(
    entity: str,
    records: list[dict],
    before: Tables,
    after: Tables,
    supplier_id: int,
    supplier_links_only: bool,
) -> None:
    is_flavor = entity == "flavor"
    id_column = f"{entity}_id"
    key = itemgetter("name", "vendor_id" if is_flavor else "code")
    links = before[f"{entity}_identifier"]
    supplier_links = [link for link in links if link["data_supplier_id"] == supplier_id]

    pending_rows = {row["id"]: row for row in after[entity]}
    matched = set()
    for record in records:
        for link in supplier_links if supplier_links_only else links:
            if (
                link["identifier"] == record["identifier"]
                and link[id_column] in pending_rows
            ):
                row = pending_rows.pop(link[id_column])
                row.update(
                    {
                        name: record[name]
                        for name in row
                        if name not in ("id", "vendor_id")
                    }
                )
                matched.add(record["identifier"])

    id_by_key = {
        key(row): row["id"]
        for row in sorted(before[entity], key=lambda row: -row["id"])
    }
    used_keys = {key(row) for row in after[entity]} if is_flavor else set()
    referenced_ids = [row.get(id_column, 0) for rows in before.values() for row in rows]
    last_id = max([0, *referenced_ids, *(row["id"] for row in before[entity])])
    if is_flavor:
        first_by_key = {key(record): record for record in reversed(records)}
        records = [record for record in records if first_by_key[key(record)] is record]
    for record in records:
        if not (
            record["identifier"] in matched
            or key(record) in id_by_key
            or key(record) in used_keys
        ):
            last_id = id_by_key[key(record)] = last_id + 1
            values = {
                name: value for name, value in record.items() if name != "identifier"
            }
            after[entity].append({"id": last_id, **values})

    linked_identifiers = {link["identifier"] for link in supplier_links}
    after[f"{entity}_identifier"] += [
        {
            id_column: id_by_key[key(r)],
            "data_supplier_id": supplier_id,
            "identifier": r["identifier"],
        }
        for r in records
        if r["identifier"] not in linked_identifiers and key(r) in id_by_key
    ]
