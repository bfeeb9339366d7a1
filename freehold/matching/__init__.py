"""Entity resolution for misspelt cities, relisted dwellings and agents with multiple ids."""
