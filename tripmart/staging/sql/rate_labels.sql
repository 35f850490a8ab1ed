(MAP {1: 'Standard', 2: 'JFK', 3: 'Newark', 4: 'Nassau/Westchester', 5: 'Negotiated',
    6: 'Group ride', 99: 'Null/Unknown'})
