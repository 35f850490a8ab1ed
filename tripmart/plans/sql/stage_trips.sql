-- Storing the staged trips and reading them back changes nothing.
${staged_trips}
