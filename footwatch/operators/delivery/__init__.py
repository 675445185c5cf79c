"""Ad delivery for visit-tracked ad groups, and its comparison with attributed visits."""
