"""DataFrame -> DataFrame operators: verdicts, quarantine, reports, audits, graphs."""
