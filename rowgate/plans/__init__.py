"""End-to-end runs: validate, quarantine, publish and reconcile."""
