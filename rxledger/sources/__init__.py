"""Readers of claims, enrollment, dictionary and raw extract inputs."""
from rxledger.sources.drug_lookup import (
    kept_entries,
    lookup_entries,
    prepare_drug_lookup,
    read_drug_lookup_json,
)
from rxledger.sources.tables import claim_rows, extract_text, lookup_files, member_spans

__all__ = [
    "claim_rows",
    "extract_text",
    "kept_entries",
    "lookup_entries",
    "lookup_files",
    "member_spans",
    "prepare_drug_lookup",
    "read_drug_lookup_json",
]
