"""Sequential reference implementation of the access sync, used to validate the batch version."""

from dataclasses import dataclass, field

from tests.odd_rows import Rows, read_rows

SYNC_TIME = "08:00:00.000000"
TEXT_FIELDS = ("display_name", "job_title")
TITLE_RULES = [
    ("cafeteria manager", "cafeteria manager"),
    ("cafeteria assistant manager", "cafeteria manager"),
    ("regional manager", "support cafeteria manager"),
    ("special diet manager", "agent"),
    ("", "no access"),
]


@dataclass
class Account:
    user_id: int
    display_name: str | None
    email: str | None
    job_title: str | None
    modified_on: str | None
    roles: dict[int, int | None] = field(default_factory=dict)
    versions: list[tuple] = field(default_factory=list)
    is_new: bool = False
    requested: bool = False

    @property
    def first_role(self) -> int | None:
        return self.roles[min(self.roles)] if self.roles else None

    @property
    def row(self) -> tuple:
        return (
            self.user_id,
            self.display_name,
            self.email,
            self.job_title,
            self.modified_on,
        )

    @property
    def rows_with_roles(self) -> list[tuple]:
        return [
            self.row + assignment for assignment in self.roles.items() or [(None, None)]
        ]

    def note_version(self, seq: int | None) -> None:
        self.versions.append((self.display_name, self.job_title, seq))


class OneByOne:
    """In-memory user directory, loaded from `data_dir`, that applies requests sequentially."""

    def __init__(self, data_dir: str):
        codes = read_rows(data_dir, "code_lists")
        self.labels = {
            code["code_id"]: code["label"] for code in codes if code["kind"] == "role"
        }
        self.accounts = {
            row["user_id"]: Account(**row) for row in read_rows(data_dir, "app_users")
        }
        self.ownerless, self.log = [], []
        assignments = read_rows(data_dir, "role_assignments")
        self.last_assignment = max(
            (row["role_assignment_id"] for row in assignments), default=0
        )
        for row in assignments:
            if row["user_id"] in self.accounts:
                self.accounts[row["user_id"]].roles[row["role_assignment_id"]] = row[
                    "role_id"
                ]
            else:
                self.ownerless.append(tuple(row.values()))
        for account in self.accounts.values():
            account.note_version(None)

    def apply_all(self, requests: Rows) -> "OneByOne":
        for request in sorted(requests, key=lambda request: request["seq"]):
            lengths_ok = all(
                len(request[name] or "") <= 100 for name in ("email", *TEXT_FIELDS)
            )
            if (
                request["request_type"] == "sync"
                and request["email"] is not None
                and lengths_ok
            ):
                self._apply(request)
        return self

    def rows_with_roles(self) -> list[tuple]:
        return [
            row for account in self.accounts.values() for row in account.rows_with_roles
        ]

    def _codes(self, role_name: str) -> set[int]:
        return {
            code
            for code, label in self.labels.items()
            if (label or "").lower() == role_name
        }

    def _apply(self, request: dict) -> None:
        title = (request["job_title"] or "").lower()
        role_name = next(role for phrase, role in TITLE_RULES if phrase in title)
        role_id = min(self._codes(role_name), default=None)
        matching_user_ids = [
            account.user_id
            for account in self.accounts.values()
            if account.email is not None
            and account.email.lower() == request["email"].lower()
        ]
        if matching_user_ids:
            self._update(self.accounts[min(matching_user_ids)], request, role_id)
        else:
            self._insert(request, role_id)

    def _insert(self, request: dict, role_id: int | None) -> None:
        user_id = max(self.accounts, default=0) + 1
        self.last_assignment += 1
        values = (
            request["display_name"],
            request["email"],
            request["job_title"],
            SYNC_TIME,
        )
        roles = {self.last_assignment: role_id}
        account = Account(user_id, *values, roles, is_new=True, requested=True)
        account.note_version(request["seq"])
        self.accounts[user_id] = account
        self.log.append((request["seq"], user_id, True, False, False, None, role_id))

    def _update(self, account: Account, request: dict, role_id: int | None) -> None:
        account.requested = True
        changed = []
        for name in TEXT_FIELDS:
            old, new = getattr(account, name), request[name]
            changed.append(None not in (old, new) and old.lower() != new.lower())
            if changed[-1]:
                setattr(account, name, new)
        if any(changed):
            account.modified_on = SYNC_TIME
            account.note_version(request["seq"])
        old_role = account.first_role
        new_role = min(
            self._codes("agent") & set(account.roles.values()), default=role_id
        )
        if None not in (old_role, new_role) and old_role != new_role:
            account.roles = dict.fromkeys(account.roles, new_role)
        log_entry = (
            request["seq"],
            account.user_id,
            False,
            *changed,
            old_role,
            account.first_role,
        )
        self.log.append(log_entry)


def replay_access_requests(data_dir: str) -> OneByOne:
    """Apply all access requests in `data_dir` and return the resulting user directory."""
    return OneByOne(data_dir).apply_all(read_rows(data_dir, "access_requests"))
