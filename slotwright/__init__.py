"""slotwright: meeting-room scheduling and reservation jobs on Spark.

Weekly schedules become 30-minute slots, availability is computed for all
rooms at once, and tables or streams of reservation requests are validated
and admitted under the service's role and one-holder-per-slot rules.
"""

__version__ = "0.1.0"
