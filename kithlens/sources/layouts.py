"""Record layouts of the input files. A user and their page share the same id."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """A record schema: the fields in file order and the subset required to load a record."""

    source: str
    fields: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The layout as a Spark DDL schema string."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())

    def position(self, name: str) -> int:
        """Return the zero-based index of a field within a line."""
        return list(self.fields).index(name)


PROFILES = Layout(
    source="profiles",
    fields={
        "page_id": "bigint",
        "name": "string",
        "nationality": "string",
        "country_code": "int",
        "hobby": "string",
    },
    required=("page_id", "country_code"),
)

FRIENDSHIPS = Layout(
    source="friendships",
    fields={
        "friendship_id": "bigint",
        "person_id": "bigint",
        "friend_id": "bigint",
        "detail": "string",
    },
    required=("person_id", "friend_id"),
)

FRIENDSHIP_TIMES = Layout(
    source="friendship times",
    fields={"friendship_id": "bigint", "declared_time": "bigint"},
    required=("friendship_id",),
)

ACCESS_LOG = Layout(
    source="access",
    fields={
        "access_id": "bigint",
        "by_who": "bigint",
        "what_page": "bigint",
        "access_type": "int",
        "access_time": "bigint",
    },
    required=("by_who", "what_page", "access_type", "access_time"),
)
