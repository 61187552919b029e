"""Definitions of the eight change forms, plus cleaning and routing of raw submissions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.functions.keys import split_boat_key, split_key
from keelbook.functions.rules import all_violations, any_empty, first_violation
from keelbook.functions.text import clean_text, equals_ignore_case, strip
from keelbook.operators.copies import deduplicate_by_key


@dataclass(frozen=True)
class Form:
    """A page action, with the job that handles it and the fields it uses."""

    job: str
    page: str
    action: str
    fields: tuple[str, ...]

    @property
    def adds(self) -> bool:
        return self.action in ("create", "add")

    @property
    def is_sent(self) -> str:
        """SQL predicate that matches raw requests submitted through this form."""
        return (
            f"page = '{self.page}' AND {equals_ignore_case('form_action', self.action)}"
        )


CREATE_SAILOR = Form(
    "create_sailors", "sailors", "create", ("email", "firstname", "surname", "stype")
)
DELETE_SAILOR = Form("delete_sailors", "sailors", "delete", ("email",))
CREATE_RESERVATION = Form(
    "create_reservations",
    "reservations",
    "create",
    ("start_date", "end_date", "boat_key", "responsible"),
)
DELETE_RESERVATION = Form(
    "delete_reservations",
    "reservations",
    "delete",
    ("start_date", "end_date", "country", "cni"),
)
ADD_TO_CREW = Form("authorise_sailors", "authorised", "add", ("rkey", "sailor"))
REMOVE_FROM_CREW = Form(
    "deauthorise_sailors", "authorised", "remove", ("rkey", "sailor")
)
CREATE_TRIP = Form(
    "register_trips",
    "trips",
    "create",
    ("rkey", "takeoff", "arrival", "insurance", "skipper", "from_loc", "to_loc"),
)
DELETE_TRIP = Form("delete_trips", "trips", "delete", ("rkey", "takeoff"))

SAILOR_FORMS = (CREATE_SAILOR, DELETE_SAILOR)
RESERVATION_FORMS = (CREATE_RESERVATION, DELETE_RESERVATION)
CREW_FORMS = (ADD_TO_CREW, REMOVE_FROM_CREW)
TRIP_FORMS = (CREATE_TRIP, DELETE_TRIP)
FORMS = (*SAILOR_FORMS, *RESERVATION_FORMS, *CREW_FORMS, *TRIP_FORMS)

_INSERT_TABLES_BY_FORM = {
    CREATE_SAILOR: ("sailors",),
    CREATE_RESERVATION: ("reservations", "crew", "date_intervals"),
    ADD_TO_CREW: ("crew",),
    CREATE_TRIP: ("trips",),
}
_CASE_INSENSITIVE_FIELDS = ("form_action", "stype")


def get_append_only_tables(forms: Sequence[Form]) -> set[str]:
    """Return the tables the forms insert into, or an empty set if any form deletes."""
    if not all(form.adds for form in forms):
        return set()
    return {table for form in forms for table in _INSERT_TABLES_BY_FORM[form]}


def normalize_field(field: str) -> Column:
    """Trim a field, replace null with an empty string, and lowercase it if case-insensitive."""
    return (
        F.lower(clean_text(field))
        if field in _CASE_INSENSITIVE_FIELDS
        else clean_text(field)
    )


def with_job(requests: DataFrame) -> DataFrame:
    """Trim `form_action` and add the `job` that handles the request, or null if none does."""
    job = first_violation(**{form.job: form.is_sent for form in FORMS})
    return requests.withColumns({"form_action": clean_text("form_action"), "job": job})


def matches_forms(*forms: Form) -> str:
    """Return a SQL predicate that matches rows whose `job` handles one of the forms."""
    return f"job IN ({', '.join(repr(form.job) for form in forms)})"


def get_submissions(requests: DataFrame, form: Form) -> DataFrame:
    """Return a form's deduplicated submissions with `job`, `adds` and the normalized fields.

    Supports both batch and streaming DataFrames.
    """
    submissions = requests.filter(form.is_sent)
    normalized = submissions.select(
        "request_id", *(normalize_field(name).alias(name) for name in form.fields)
    )
    deduplicated = deduplicate_by_key(normalized, "request_id")
    return deduplicated.selectExpr("*", f"'{form.job}' AS job", f"{form.adds} AS adds")


def clean_and_route(requests: DataFrame) -> DataFrame:
    """Return each request with its job, `status`, normalized field values and empty field names.

    The status is `routed`, `ignored` for a page view with no action, or `err` for an unknown action.
    """
    field_values = empty_fields = F.expr("CAST(array() AS array<string>)")
    for form in FORMS:
        is_form = F.expr(matches_forms(form))
        form_empty_fields = all_violations(
            **{name: any_empty(name) for name in form.fields}
        )
        field_values = F.when(is_form, F.array(*form.fields)).otherwise(field_values)
        empty_fields = F.when(is_form, form_empty_fields).otherwise(empty_fields)
    status = first_violation(
        routed="job IS NOT NULL", ignored=any_empty("form_action"), err="true"
    )
    field_names = dict.fromkeys(name for form in FORMS for name in form.fields)
    return (
        with_job(requests)
        .withColumns(
            {name: normalize_field(name) for name in ("form_action", *field_names)}
        )
        .withColumns(
            {
                "status": status,
                "field_values": field_values,
                "empty_fields": empty_fields,
            }
        )
        .select(
            "request_id", "form_action", "job", "status", "field_values", "empty_fields"
        )
        .distinct()
    )


def decode_keys(requests: DataFrame) -> DataFrame:
    """Return one row per submitted composite key, split into `pieces` if it is well formed."""
    key_fields = ["rkey", "boat_key", "from_loc", "to_loc"]
    unpivoted = requests.unpivot("request_id", key_fields, "field", "text")
    key_parts = F.when(
        F.expr("field = 'boat_key'"), split_boat_key(strip("text"))
    ).otherwise(split_key("text", F.expr("if(field = 'rkey', 4, 2)")))
    return (
        unpivoted.filter("text IS NOT NULL")
        .distinct()
        .withColumn("pieces", key_parts)
        .selectExpr("request_id", "field", "pieces IS NOT NULL AS is_valid", "pieces")
    )
