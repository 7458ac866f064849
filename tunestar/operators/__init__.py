"""DataFrame operators: star builders, checks, activity and listener reports."""
