"""skyledger: flight-logbook loading and analytics as Spark DataFrame jobs.

Raw flight legs are rolled up into logbook sheets, resolved against aircraft, customer,
crew and airport lookups into entries, turned into schedules with local times, and
summarised into a daily pilot duty roster; around that load sit audits, reports, graph
and streaming jobs over the same tables.
"""

__version__ = "0.1.0"
