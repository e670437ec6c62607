"""The state-by-year panel: assembly, labels, reports, audits and updates."""
