(MAP {0: 'Flex Fare', 1: 'Credit', 2: 'Cash', 3: 'No Charge', 4: 'Dispute', 5: 'Unknown',
    6: 'Voided'})
