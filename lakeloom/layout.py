"""Where the layers of a lakehouse live: path tables under one storage root, and catalog
schema names built from layer, environment, stage and source."""

from __future__ import annotations

from dataclasses import dataclass

LAYER_STAGE = {"bronze": "raw", "silver": "curated", "gold": "serving"}


@dataclass(frozen=True)
class Lakehouse:
    """Storage root and environment of one lakehouse.

    Path tables are `{root}/{layer}/{env}/{domain}/{table}`; catalog schemas are
    `{layer}_{env}_{stage}_{source}` (for example bronze_dev_raw_crm)."""

    root: str
    env: str = "dev"

    def path(self, layer: str, domain: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{self.env}/{domain}/{table}"

    def schema_name(self, layer: str, source: str, stage: str | None = None) -> str:
        return f"{layer}_{self.env}_{stage or LAYER_STAGE[layer]}_{source}"

    def schema_location(self, schema: str) -> str:
        return f"{self.root.rstrip('/')}/catalog/{schema}.db"

    def checkpoint_for(self, target: str) -> str:
        """Stream checkpoint of a path or table name: depends only on the target and sits
        outside the table's data directory."""
        safe = target.strip("/").replace("://", "/").replace("`", "")
        return f"{self.root.rstrip('/')}/_checkpoints/{safe}"
