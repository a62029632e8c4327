"""End-to-end pipeline from the event dump and stored responses to a validated warehouse."""
