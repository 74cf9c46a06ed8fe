from blocktime.llm.cli import main

main()
