"""Account adoption of the new attribution workflow and its impact."""
