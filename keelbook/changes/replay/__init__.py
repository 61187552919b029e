"""Replay all four pages in global order, so each request sees all earlier changes to every table.

Requests for different reservations depend on each other only through sailors: a booking or crew
row requires its sailor to exist, and a sailor can be deleted only while unreferenced. The two sides
are therefore validated alternately, each in parallel over its own keys and against the other's
history:

1. `sailor_side` validates the sailors page, initially assuming that stored references to sailors
   do not change, and gives each booking or crew request its sailor's status at that point in time.
2. `booking_side` validates the other three pages for reservations where any such status is new.
   This determines when references to sailors start and end. Then repeat from step 1.

The iteration converges when no status changes. Every outcome is then consistent with all earlier
ones, so the result equals applying the requests sequentially. Each pass corrects at least the
earliest incorrect outcome, and another pass is needed only when a corrected delete affects another
one.
"""
